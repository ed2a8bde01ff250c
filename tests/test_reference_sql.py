"""Each query against reference SQL that states its result, on the sf0.01 estate and on the odd one.

The odd estate repeats rows and keys and carries NULLs where the regular one has few.
"""

from __future__ import annotations

import pytest

from matchday.operators import audit, cleaning, custody, daily_audit, gates, inject, resolution, sales, suggestions
from matchday.plans import jobs
from matchday.sources import estate
from matchday.streaming import feeds
from tests.conftest import data_dir
from tests.reference import assert_same

CASES = {
    "audit_missing_identifier": (jobs.audit_missing_identifier, audit.MISSING_IDENTIFIER_SHARE_SQL),
    "audit_missing_identifier_by_fixture": (jobs.audit_missing_identifier_by_fixture, audit.MISSING_IDENTIFIER_SHARE_BY_FIXTURE_SQL),
    "audit_missing_identifier_by_gate": (jobs.audit_missing_identifier_by_gate, audit.MISSING_IDENTIFIER_SHARE_BY_GATE_SQL),
    "audit_null_status": (jobs.audit_null_status, audit.NULL_STATUS_SHARE_SQL),
    "audit_label_cardinality": (jobs.audit_label_cardinality, audit.LABEL_CARDINALITY_SQL),
    "audit_uncastable_dates": (jobs.audit_uncastable_dates, audit.UNCASTABLE_DATE_SHARE_SQL),
    "audit_missing_order_ref": (jobs.audit_missing_order_ref, audit.MISSING_ORDER_REF_SHARE_SQL),
    "audit_missing_order_ref_by_fixture": (jobs.audit_missing_order_ref_by_fixture, audit.MISSING_ORDER_REF_SHARE_BY_FIXTURE_SQL),
    "audit_catalogue_mix": (jobs.audit_catalogue_mix, audit.CATALOGUE_MIX_SQL),
    "audit_transfer_kinds": (jobs.audit_transfer_kinds, audit.TRANSFER_KINDS_SQL),
    "cashless_spend_by_fixture": (jobs.cashless_spend_by_fixture, audit.CASHLESS_SPEND_BY_FIXTURE_SQL),
    "table_row_counts": (jobs.table_row_counts, audit.TABLE_ROW_COUNTS_SQL),
    "constraint_violations": (jobs.constraint_violations, audit.CONSTRAINT_VIOLATIONS_SQL),
    "audit_join_key_duplicates": (jobs.audit_join_key_duplicates, audit.JOIN_KEY_DUPLICATES_SQL),
    "daily_defect_trend": (jobs.daily_defect_trend, daily_audit.DEFECT_TREND_SQL),
    "defect_audit_report": (jobs.defect_audit_report, audit.DEFECT_AUDIT_REPORT_SQL),
    "scrub_datetimes": (jobs.scrub_datetimes, cleaning.SCRUBBED_PAYMENT_DATES_SQL),
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_PAYMENTS_SQL),
    "timestamp_parse_coverage": (jobs.timestamp_parse_coverage, cleaning.PAYMENT_PARSE_COVERAGE_SQL),
    "datetime_branch_profile": (jobs.datetime_branch_profile, cleaning.PAYMENT_BRANCH_PROFILE_SQL),
    "clean_scan_times": (jobs.clean_scan_times, cleaning.CLEAN_SCAN_TIMES_SQL),
    "clean_transfer_times": (jobs.clean_transfer_times, cleaning.CLEAN_TRANSFER_TIMES_SQL),
    "clean_cashless_times": (jobs.clean_cashless_times, cleaning.CLEAN_CASHLESS_TIMES_SQL),
    "canonicalise_labels": (jobs.canonicalise_labels, cleaning.CANONICAL_LABELS_SQL),
    "label_status": (jobs.label_status, cleaning.STATUS_LABELS_SQL),
    "clean_ticket_lines": (jobs.clean_ticket_lines, cleaning.CLEAN_TICKET_LINES_SQL),
    "category_breakdown": (jobs.category_breakdown, cleaning.CATEGORY_BREAKDOWN_SQL),
    "category_mapping_accuracy": (jobs.category_mapping_accuracy, cleaning.CATEGORY_MAPPING_ACCURACY_SQL),
    "label_variant_inventory": (jobs.label_variant_inventory, cleaning.LABEL_VARIANT_INVENTORY_SQL),
    "status_label_breakdown": (jobs.status_label_breakdown, cleaning.STATUS_LABEL_BREAKDOWN_SQL),
    "lines_unknown_product": (jobs.lines_unknown_product, cleaning.LINES_UNKNOWN_PRODUCT_SQL),
    "line_type_disagreement": (jobs.line_type_disagreement, cleaning.LINE_TYPE_DISAGREEMENT_SQL),
    "ticket_volume_by_product_type": (jobs.ticket_volume_by_product_type, cleaning.TICKET_VOLUME_BY_PRODUCT_TYPE_SQL),
    "share_transfer_conflicts": (jobs.share_transfer_conflicts, resolution.SHARE_TRANSFER_CONFLICTS_SQL),
    "reentry_scans": (jobs.reentry_scans, resolution.REENTRY_SCANS_SQL),
    "scan_holders_at_entry": (jobs.scan_holders_at_entry, custody.HOLDERS_AT_ENTRY_SQL),
    "gate_arrival_peaks": (jobs.gate_arrival_peaks, gates.GATE_ARRIVAL_PEAKS_SQL),
    "unmapped_label_suggestions": (jobs.unmapped_label_suggestions, suggestions.UNMAPPED_LABEL_SUGGESTIONS_SQL),
    "orphan_barcode_candidates": (jobs.orphan_barcode_candidates, suggestions.ORPHAN_BARCODE_CANDIDATES_SQL),
    "payment_reconciliation_run": (jobs.payment_reconciliation_run, sales.PAYMENT_RECONCILIATION_SQL),
    "match_sales_curve": (jobs.match_sales_curve, sales.MATCH_SALES_CURVE_SQL),
    "inject_nulls": (jobs.inject_nulls, inject.PLANTED_MISSING_IDENTIFIERS_SQL),
    "scramble_timestamps": (jobs.scramble_timestamps, inject.SCRAMBLED_SCAN_TIMES_SQL),
    "inject_label_variants": (jobs.inject_label_variants, inject.PLANTED_LABEL_VARIANTS_SQL),
    "sample_transfers": (jobs.sample_transfers, inject.SAMPLED_TRANSFERS_SQL),
    "sample_seat_shares": (jobs.sample_seat_shares, inject.SAMPLED_SEAT_SHARES_SQL),
    "estate_ingest": (jobs.estate_ingest, estate.ESTATE_INGEST_REPORT_SQL),
    "missing_identifier_audit_stream": (jobs.missing_identifier_audit_stream, feeds.MISSING_IDENTIFIER_STREAM_SQL),
    "late_ticket_link_stream": (jobs.late_ticket_link_stream, feeds.LATE_TICKET_LINKS_SQL),
    "cashless_audit_stream": (jobs.cashless_audit_stream, feeds.CASHLESS_AUDIT_STREAM_SQL),
}


@pytest.mark.parametrize("estate", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, estate):
    job, sql = CASES[name]
    root = data_dir() / estate
    assert_same(job(spark, str(root)), root, sql)
