WITH {detections}, {extracted}, {review}
SELECT image_id, box_no, matched_term FROM matched WHERE hit
