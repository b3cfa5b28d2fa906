WITH {normalized}, {train_stats}
SELECT id, vendor, total_num, vendor_count, vendor_median, vendor_mad, global_count, global_median, global_mad
FROM joined
