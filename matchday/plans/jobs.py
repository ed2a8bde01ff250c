"""One entry point per query: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the estate tables (``root/<table>.parquet``). Each job loads what
it needs with the declared schemas and returns a lazy DataFrame, except the jobs whose purpose
is to write (ingest, layer build, reports, campaign export, streams): those write under a folder
of their own inside the cluster's shared checkpoint folder (:mod:`matchday.session`) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import audit, cleaning, custody, daily_audit, gates, inject, people, resolution, sales, segments, suggestions, visits
from matchday.plans import layer as layer_jobs
from matchday.session import job_folder
from matchday.sources.estate import estate_ingest as _estate_ingest, load_estate, load_table
from matchday.streaming import feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return resolution.resolve_scans(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer"))


def _attendance(spark: SparkSession, root: str) -> DataFrame:
    return resolution.fan_fixture_attendance(_resolved(spark, root))


def _window_attendance(spark: SparkSession, root: str, window: DataFrame) -> DataFrame:
    """Attendance at the window's fixtures; no other scan is resolved."""
    scans = segments.window_scans(_t(spark, root, "access_scan"), window)
    return resolution.fan_fixture_attendance(resolution.resolve_scans(scans, _t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer")))


def _segments(spark: SparkSession, root: str, n: int = segments.WINDOW_SIZE) -> layer_jobs.Segments:
    products = _t(spark, root, "product_catalogue")
    clean_lines = cleaning.clean_ticket_lines(_t(spark, root, "ticket_line"), products)
    return layer_jobs.build_segments(products, _t(spark, root, "access_scan"), clean_lines, _window_attendance(spark, root, segments.recent_fixtures(products, n)), n)


def _window(spark: SparkSession, root: str) -> DataFrame:
    return segments.recent_fixtures(_t(spark, root, "product_catalogue"))


# --- sources and constraints -------------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load volumes: ticket lines, scans, cashless rows and match fixtures."""
    return audit.table_row_counts(load_estate(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys and forbidden NULLs per table."""
    return audit.constraint_violations(load_estate(spark, root))


def estate_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven exports with declared schemas, write them as typed tables, report violations."""
    return _estate_ingest(spark, root, job_folder(spark, "estate_ingest", root))


# --- defect audit ------------------------------------------------------------------------


def audit_missing_identifier(spark: SparkSession, root: str) -> DataFrame:
    """Share of scans without a ticket identifier."""
    return audit.audit_missing_identifier(_t(spark, root, "access_scan"))


def audit_missing_identifier_by_fixture(spark: SparkSession, root: str) -> DataFrame:
    """Share of scans without a ticket identifier, per fixture."""
    return audit.audit_missing_identifier_by_fixture(_t(spark, root, "access_scan"))


def audit_missing_identifier_by_gate(spark: SparkSession, root: str) -> DataFrame:
    """Share of scans without a ticket identifier, per turnstile gate."""
    return audit.audit_missing_identifier_by_gate(_t(spark, root, "access_scan"))


def audit_null_status(spark: SparkSession, root: str) -> DataFrame:
    """Share of ticket lines with a NULL status."""
    return audit.audit_null_status(_t(spark, root, "ticket_line"))


def audit_label_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw labels against distinct true categories."""
    return audit.audit_label_cardinality(_t(spark, root, "ticket_line"))


def label_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw labels and true categories, estimated with HyperLogLog."""
    return audit.label_cardinality_approx(_t(spark, root, "ticket_line"))


def audit_uncastable_dates(spark: SparkSession, root: str) -> DataFrame:
    """Share of payment dates a plain date cast rejects."""
    return audit.audit_uncastable_dates(_t(spark, root, "ticket_payment"))


def audit_missing_order_ref(spark: SparkSession, root: str) -> DataFrame:
    """Share of cashless rows without an order reference."""
    return audit.audit_missing_order_ref(_t(spark, root, "cashless_transaction"))


def audit_missing_order_ref_by_fixture(spark: SparkSession, root: str) -> DataFrame:
    """Share of cashless rows without an order reference, per fixture."""
    return audit.audit_missing_order_ref_by_fixture(_t(spark, root, "cashless_transaction"))


def audit_catalogue_mix(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products per type."""
    return audit.audit_catalogue_mix(_t(spark, root, "product_catalogue"))


def audit_transfer_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Whole-ticket transfers against one-fixture seat shares."""
    return audit.audit_transfer_kinds(_t(spark, root, "ticket_transfer"))


def audit_join_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Join-key values on the ticket side held by several rows (fan-out risk)."""
    return audit.audit_join_key_duplicates(_t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer"))


def cashless_spend_by_fixture(spark: SparkSession, root: str) -> DataFrame:
    """Cashless value per fixture and how much of it has no route back to a fan."""
    return audit.cashless_spend_by_fixture(_t(spark, root, "cashless_transaction"))


def defect_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven audits as one long report, written as a table."""
    return layer_jobs.defect_audit_report(load_estate(spark, root), job_folder(spark, "defect_audit_report", root))


def _daily_parts(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "daily_audit", root)
    daily_audit.store_parts(daily_audit.daily_parts(load_estate(spark, root)), folder)
    return daily_audit.read_parts(spark, folder)


def daily_audit_merge(spark: SparkSession, root: str) -> DataFrame:
    """Store the audit day by day, and add the days up to the audit of the season."""
    return daily_audit.merged_audit(_daily_parts(spark, root))


def daily_defect_trend(spark: SparkSession, root: str) -> DataFrame:
    """Shares of defective rows by day: when did a feed start to fail?"""
    return daily_audit.defect_trend(_daily_parts(spark, root))


# --- cleaning ----------------------------------------------------------------------------


def scrub_datetimes(spark: SparkSession, root: str) -> DataFrame:
    """First datetime cleaning step on payment dates."""
    return cleaning.scrub_datetimes(_t(spark, root, "ticket_payment"))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a zone-less clean payment time."""
    return cleaning.clean_transactions(_t(spark, root, "ticket_payment"))


def timestamp_parse_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, zero-date and unparsed payment dates."""
    return cleaning.timestamp_parse_coverage(clean_transactions(spark, root))


def datetime_branch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payment dates per cleaning branch."""
    return cleaning.datetime_branch_profile(_t(spark, root, "ticket_payment"))


def clean_scan_times(spark: SparkSession, root: str) -> DataFrame:
    """Scans with clean scan times."""
    return cleaning.clean_scan_times(_t(spark, root, "access_scan"))


def clean_transfer_times(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with clean transfer times."""
    return cleaning.clean_transfer_times(_t(spark, root, "ticket_transfer"))


def clean_cashless_times(spark: SparkSession, root: str) -> DataFrame:
    """Cashless rows with clean payment times."""
    return cleaning.clean_cashless_times(_t(spark, root, "cashless_transaction"))


def canonicalise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw category labels mapped to the four categories."""
    return cleaning.canonicalise_labels(_t(spark, root, "ticket_line"))


def label_status(spark: SparkSession, root: str) -> DataFrame:
    """Status codes with an explicit vocabulary."""
    return cleaning.label_status(_t(spark, root, "ticket_line"))


def clean_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ticket lines."""
    return cleaning.clean_ticket_lines(_t(spark, root, "ticket_line"), _t(spark, root, "product_catalogue"))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Lines and raw spellings per category."""
    return cleaning.category_breakdown(_t(spark, root, "ticket_line"))


def category_mapping_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (true category, mapped category)."""
    return cleaning.category_mapping_accuracy(_t(spark, root, "ticket_line"))


def label_variant_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every raw spelling with volume and mapped category."""
    return cleaning.label_variant_inventory(_t(spark, root, "ticket_line"))


def unmapped_label_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A category for each unknown label, by its closest known spelling."""
    return suggestions.unmapped_label_suggestions(_t(spark, root, "ticket_line"))


def status_label_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Lines per status label."""
    return cleaning.status_label_breakdown(_t(spark, root, "ticket_line"))


def lines_unknown_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose product is not in the catalogue."""
    return cleaning.lines_unknown_product(_t(spark, root, "ticket_line"), _t(spark, root, "product_catalogue"))


def line_type_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Typed product type against the catalogue's."""
    return cleaning.line_type_disagreement(_t(spark, root, "ticket_line"), _t(spark, root, "product_catalogue"))


def ticket_volume_by_product_type(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines and live lines per product type."""
    return cleaning.ticket_volume_by_product_type(clean_ticket_lines(spark, root))


# --- resolution --------------------------------------------------------------------------


def link_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans with the ticket lines of their identifier."""
    return resolution.link_scans(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"))


def attach_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Linked scans with seat-share and whole-transfer recipients."""
    return resolution.attach_overrides(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer"))


def resolve_scans(spark: SparkSession, root: str) -> DataFrame:
    """Every scan resolved to its attendee."""
    return _resolved(spark, root)


def resolve_scans_by_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Every scan resolved, from tables stored by barcode that later runs join without a shuffle."""
    tables = layer_jobs.write_by_barcode(load_estate(spark, root), job_folder(spark, "by_barcode", root))
    return resolution.resolve_stored(*tables)


def resolution_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Resolved rows per outcome."""
    return resolution.resolution_breakdown(_resolved(spark, root))


def resolution_by_fixture(spark: SparkSession, root: str) -> DataFrame:
    """Resolved rows per fixture and outcome."""
    return resolution.resolution_by_fixture(_resolved(spark, root))


def fan_fixture_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (fan, fixture) attendance."""
    return _attendance(spark, root)


def fan_attendance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fixtures attended per fan."""
    return resolution.fan_attendance_counts(_attendance(spark, root))


def attendance_by_ticket_source(spark: SparkSession, root: str) -> DataFrame:
    """Per attending fan, fixtures on own tickets and on tickets bought by others."""
    return resolution.attendance_by_ticket_source(_resolved(spark, root))


def scan_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Scans that resolution multiplies."""
    return resolution.scan_fanout(_t(spark, root, "access_scan"), _resolved(spark, root))


def share_transfer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with both a seat share and a whole transfer."""
    return resolution.share_transfer_conflicts(_t(spark, root, "ticket_transfer"))


def reentry_scans(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes scanned several times at one fixture."""
    return resolution.reentry_scans(_t(spark, root, "access_scan"))


def fixture_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per match: scans, unattributable scans and attributed fans."""
    return resolution.fixture_attendance_summary(_t(spark, root, "product_catalogue"), _t(spark, root, "access_scan"), _resolved(spark, root))


def fixture_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct fans attributed per match."""
    return resolution.fixture_reach_approx(_t(spark, root, "product_catalogue"), _resolved(spark, root))


def late_transfer_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """Resolutions decided by a transfer recorded after the scan."""
    return resolution.late_transfer_resolutions(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer"))


def scan_holders_at_entry(spark: SparkSession, root: str) -> DataFrame:
    """Each visit credited to the person who held the ticket when it was scanned."""
    return custody.holders_at_entry(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"), _t(spark, root, "ticket_transfer"))


def gate_arrival_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest 15 minutes at each gate of each match."""
    return gates.gate_arrival_peaks(_t(spark, root, "access_scan"), _t(spark, root, "product_catalogue"))


def orphan_barcode_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Tickets that scanned barcodes without a ticket may have been meant for."""
    return suggestions.orphan_barcode_candidates(_t(spark, root, "access_scan"), _t(spark, root, "ticket_line"))


# --- layer and reports -------------------------------------------------------------------


def _layer(spark: SparkSession, root: str) -> layer_jobs.Layer:
    return layer_jobs.build_layer(load_estate(spark, root))


def layer_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Scans per outcome and payment-date coverage, as one long table."""
    return layer_jobs.layer_summary_report(_layer(spark, root))


def resolved_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the four layer tables; one row per table with its row count."""
    return layer_jobs.resolved_layer_build(load_estate(spark, root), job_folder(spark, "resolved_layer_build", root))


def register_layer_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layer as four temporary views; one row per view with its row count."""
    return layer_jobs.register_layer_views(spark, _layer(spark, root))


def full_estate_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Reload, audit, build the layer and report segment impact, as one written report."""
    return layer_jobs.full_estate_rebuild(spark, root, job_folder(spark, "full_estate_rebuild", root))


# --- segments ----------------------------------------------------------------------------


def recent_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The four latest matches."""
    return _window(spark, root)


def season_holders(spark: SparkSession, root: str) -> DataFrame:
    """Season-ticket holders and their tickets."""
    return segments.season_holders(clean_ticket_lines(spark, root))


def naive_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Window fixtures per holder, following the ticket."""
    return _segments(spark, root).naive


def resolved_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Window fixtures per holder, following the person."""
    return _segments(spark, root).resolved


def compare_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per-holder lapsed flags under both definitions."""
    return _segments(spark, root).compared


def segment_impact(spark: SparkSession, root: str) -> DataFrame:
    """Naive and resolved segment sizes and the holders the naive list misses."""
    return segments.segment_impact(_segments(spark, root).compared)


def unattributable_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Window scans without an identifier."""
    return segments.unattributable_in_window(_t(spark, root, "access_scan"), _window(spark, root))


def unattributable_by_window_fixture(spark: SparkSession, root: str) -> DataFrame:
    """Window scans without an identifier, per fixture."""
    return segments.unattributable_by_window_fixture(_t(spark, root, "access_scan"), _window(spark, root))


def segment_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship row: segment impact and unattributable scans over the same window."""
    products = _t(spark, root, "product_catalogue")
    clean_lines = cleaning.clean_ticket_lines(_t(spark, root, "ticket_line"), products)
    return layer_jobs.segment_impact_report(products, _t(spark, root, "access_scan"), clean_lines, _window_attendance(spark, root, _window(spark, root)))


def lapsed_only_in_naive(spark: SparkSession, root: str) -> DataFrame:
    """Holders the naive list wrongly calls lapsed."""
    return segments.lapsed_only_in_naive(_segments(spark, root).compared)


def credited_visits_by_others(spark: SparkSession, root: str) -> DataFrame:
    """Window visits credited to holders who did not make them."""
    products = _t(spark, root, "product_catalogue")
    holders = segments.holder_tickets(cleaning.clean_ticket_lines(_t(spark, root, "ticket_line"), products))
    return segments.credited_visits_by_others(holders, _t(spark, root, "access_scan"), _window_attendance(spark, root, _window(spark, root)), _window(spark, root))


def segment_impact_by_window_size(spark: SparkSession, root: str) -> DataFrame:
    """Segment impact for every window size."""
    products = _t(spark, root, "product_catalogue")
    holders = segments.holder_tickets(cleaning.clean_ticket_lines(_t(spark, root, "ticket_line"), products))
    return segments.segment_impact_by_window_size(products, holders, _t(spark, root, "access_scan"), _attendance(spark, root))


def segment_impact_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Segment impact for the matches of each month and of each day of the week, from a stored index of visits."""
    estate = load_estate(spark, root)
    clean_lines = cleaning.clean_ticket_lines(estate.ticket_line, estate.product_catalogue)
    index, bits = layer_jobs.write_visit_index(estate.product_catalogue, estate.access_scan, clean_lines, _attendance(spark, root), job_folder(spark, "visit_index", root))
    return visits.segment_impact_by_set(index, bits, visits.calendar_sets(estate.product_catalogue))


def renewal_campaign_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the renewal campaign list, replacing the previous one."""
    return layer_jobs.renewal_campaign_export(_segments(spark, root).compared, job_folder(spark, "renewal_campaign_export", root))


# --- people ------------------------------------------------------------------------------


def duplicate_fan_emails(spark: SparkSession, root: str) -> DataFrame:
    """Fan ids that share an email."""
    return people.duplicate_fan_emails(_t(spark, root, "fan"))


def final_ticket_holders(spark: SparkSession, root: str) -> DataFrame:
    """Who ends up with each ticket that was handed over whole."""
    return people.final_ticket_holders(_t(spark, root, "ticket_transfer"))


def holder_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Season-ticket holders' attendance by month."""
    products = _t(spark, root, "product_catalogue")
    holders = segments.holder_tickets(clean_ticket_lines(spark, root))
    matches = products.filter("product_type = 'Match'").select("product_id").distinct()
    return people.holder_attendance_trend(holders, products, _window_attendance(spark, root, matches))


def cashless_spend_per_attendee(spark: SparkSession, root: str) -> DataFrame:
    """Cashless value per attendee and match, with the remainder in rows of its own."""
    return people.cashless_spend_per_attendee(_t(spark, root, "cashless_transaction"), _attendance(spark, root))


def fan_record_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the one record per person that the CRM should hold, and which fan ids are whose."""
    return layer_jobs.fan_record_build(load_estate(spark, root), job_folder(spark, "fan_record_build", root))


def renewal_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Season-ticket holders' risk of missing the four latest matches, learned from earlier ones."""
    products = _t(spark, root, "product_catalogue")
    holders = segments.holder_tickets(clean_ticket_lines(spark, root))
    matches = products.filter("product_type = 'Match'").select("product_id").distinct()
    return people.renewal_risk(holders, products, _window_attendance(spark, root, matches))


def fan_introductions(spark: SparkSession, root: str) -> DataFrame:
    """Who brought each fan to their first match, and how many each fan has brought."""
    return people.introductions(_t(spark, root, "product_catalogue"), _resolved(spark, root))


def person_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every person scored by how recently they came, how often and how much they spent."""
    return layer_jobs.person_value_scores(load_estate(spark, root), job_folder(spark, "person_value_scores", root))


def person_timeline_build(spark: SparkSession, root: str) -> DataFrame:
    """Write each person's history over all systems in one order of time."""
    return layer_jobs.person_timeline_build(load_estate(spark, root), job_folder(spark, "person_timeline_build", root))


# --- sales -------------------------------------------------------------------------------


def payment_reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile payments with tickets, and write the baskets that don't agree to a table of their own."""
    return layer_jobs.payment_reconciliation_run(_t(spark, root, "ticket_payment"), _t(spark, root, "ticket_line"), job_folder(spark, "payment_reconciliation_run", root))


def match_sales_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many days ahead each match sells its tickets."""
    return sales.match_sales_curve(_t(spark, root, "ticket_line"), _t(spark, root, "ticket_payment"), _t(spark, root, "product_catalogue"))


# --- defect injection --------------------------------------------------------------------


def inject_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Plant missing identifiers in scans at 6.2%."""
    return inject.inject_nulls(_t(spark, root, "access_scan"), "ticket_identifier", "scan_id", 0.062, "ident")


def scramble_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode clean scan times into the seven export encodings."""
    clean = clean_scan_times(spark, root).select("scan_id", "scanned_at_clean")
    return inject.scramble_timestamps(clean, "scanned_at_clean", "scan_id")


def inject_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Plant weighted true categories and their spellings on every ticket line."""
    return inject.inject_label_variants(_t(spark, root, "ticket_line"))


def sample_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Sample whole-ticket transfers of match tickets at 11%."""
    return inject.sample_transfers(_t(spark, root, "ticket_line"), _t(spark, root, "product_catalogue"), _t(spark, root, "fan"))


def sample_seat_shares(spark: SparkSession, root: str) -> DataFrame:
    """Lend exactly 5% of season seats per match."""
    return inject.sample_seat_shares(_t(spark, root, "ticket_line"), _t(spark, root, "product_catalogue"), _t(spark, root, "fan"))


# --- streaming ---------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    folder = job_folder(spark, name, root)
    return f"{folder}/out", f"{folder}/checkpoint"


def scan_resolution_stream(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the scan feed as it arrives; returns the rows appended so far."""
    out, cp = _stream_paths(spark, "scan_resolution_stream", root)
    return feeds.scan_resolution_stream(spark, root, out, cp)


def missing_identifier_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """The missing-identifier audit kept current over the scan feed."""
    out, cp = _stream_paths(spark, "missing_identifier_audit_stream", root)
    return feeds.missing_identifier_audit_stream(spark, root, out, cp)


def fixture_attendance_stream(spark: SparkSession, root: str) -> DataFrame:
    """The fan-per-fixture grain kept current over the scan feed."""
    out, cp = _stream_paths(spark, "fixture_attendance_stream", root)
    return feeds.fixture_attendance_stream(spark, root, out, cp)


def late_ticket_link_stream(spark: SparkSession, root: str) -> DataFrame:
    """Scans linked to their tickets while both feeds arrive; returns the links appended so far."""
    out, cp = _stream_paths(spark, "late_ticket_link_stream", root)
    return feeds.late_ticket_link_stream(spark, root, out, cp)


def cashless_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cashless missing-order-reference audit kept current over the cashless feed."""
    out, cp = _stream_paths(spark, "cashless_audit_stream", root)
    return feeds.cashless_audit_stream(spark, root, out, cp)


__all__ = [name for name, obj in list(globals().items()) if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__]
