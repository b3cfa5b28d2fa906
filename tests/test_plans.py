"""Physical plans: extraction, rules and features stay in the JVM and scale out."""

import pytest

from ledgerlens.plans import boxes, receipts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    receipts.fields_from_lines, receipts.text_features, receipts.field_features, receipts.rule_verdicts,
    receipts.sanity_rules, receipts.vendor_total_stats, boxes.fields_from_boxes,
])
def test_no_python_in_hot_path(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_line_extraction_needs_no_shuffle_of_its_own(spark, small_dir):
    text = plan_text(receipts.fields_from_lines(spark, small_dir))
    # At most the round-robin spread of a small input; never a keyed shuffle.
    assert "hashpartitioning" not in text and "rangepartitioning" not in text


def test_statistics_aggregate_partially_before_the_shuffle(spark, small_dir):
    text = plan_text(receipts.vendor_total_stats(spark, small_dir))
    assert "partial_count" in text


def unpartitioned_windows(text):
    """Window specs that start with an ordering, i.e. have no partition keys."""
    out = []
    for chunk in text.split("windowspecdefinition(")[1:]:
        head = chunk.split(",")[0]
        if " ASC" in head or " DESC" in head:
            out.append(head)
    return out


def test_no_window_over_all_rows(spark, small_dir):
    # Only the per-block totals table (one row per block of values) is
    # ordered without partition keys; receipt rows never are.
    for job in (receipts.global_robust_z, receipts.basic_features, receipts.rule_verdicts,
                receipts.vendor_total_stats):
        heads = unpartitioned_windows(plan_text(job(spark, small_dir)))
        assert all("__blk" in h for h in heads), heads


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(receipts.vendor_total_stats(spark, small_dir))
    assert "ocr_lines" not in text.split("ReadSchema")[1].split("\n")[0]
