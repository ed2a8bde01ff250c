"""Resolution, segments and the jobs built on them against the same rules in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from bisect import bisect_left
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from matchday.operators import resolution
from matchday.plans import jobs, layer
from matchday.sources.estate import load_estate, load_table
from tests import plain_rules
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(spark, request):
    root = str(data_dir() / request.param)
    rows = {t: load_table(spark, root, t).collect() for t in ("access_scan", "ticket_line", "ticket_transfer", "product_catalogue", "cashless_transaction", "fan", "ticket_payment")}
    return root, rows, plain_rules.resolve(rows["access_scan"], rows["ticket_line"], rows["ticket_transfer"])


def _same(df, expected):
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


def test_resolution(spark, case):
    root, _, resolved = case
    columns = "scan_id", "product_id", "ticket_identifier", "line", "purchaser"
    _same(jobs.resolve_scans(spark, root).drop("gate"), [(*(r[c] for c in columns), r["fan"], r["outcome"]) for r in resolved])
    _same(jobs.attach_overrides(spark, root).drop("gate"), [(*(r[c] for c in columns), r["share"], r["whole"]) for r in resolved])
    _same(jobs.scan_resolution_stream(spark, root).drop("gate"), [(*(r[c] for c in columns), r["fan"], r["outcome"]) for r in resolved])
    _same(jobs.resolution_breakdown(spark, root), Counter(r["outcome"] for r in resolved).items())


def test_attendance(spark, case):
    root, rows, resolved = case
    pairs = plain_rules.attendance(resolved)
    _same(jobs.fan_fixture_attendance(spark, root), pairs)
    _same(jobs.fixture_attendance_stream(spark, root), pairs)
    scans = Counter(s.product_id for s in rows["access_scan"])
    lost = Counter(r["product_id"] for r in resolved if r["outcome"].startswith("un"))
    fans = Counter(p for _, p in pairs)
    matches = [p.product_id for p in rows["product_catalogue"] if p.product_type == "Match"]
    _same(jobs.fixture_attendance_summary(spark, root), [(m, scans[m], lost[m], fans[m]) for m in matches])
    for r in jobs.fixture_reach_approx(spark, root).collect():
        assert abs(r.attributed_fans - fans[r.product_id]) <= 0.05 * fans[r.product_id]


def test_segments(spark, case):
    root, rows, resolved = case
    pairs = plain_rules.attendance(resolved)
    both = plain_rules.compared(rows["product_catalogue"], rows["ticket_line"], rows["access_scan"], pairs)
    sizes = [(fan, len(a), len(b)) for fan, (a, b) in both.items()]
    _same(jobs.compare_segments(spark, root), [(f, a, b, int(a == 0), int(b == 0)) for f, a, b in sizes])
    _same(jobs.renewal_campaign_export(spark, root), [(f, a, b, int(a == 0)) for f, a, b in sizes if b == 0])
    _same(jobs.lapsed_only_in_naive(spark, root), [(f, b) for f, a, b in sizes if a == 0 and b > 0])
    _same(jobs.credited_visits_by_others(spark, root), [(f, p) for f, (a, b) in both.items() for p in a - b])
    impact = jobs.segment_impact_report(spark, root).first()
    missed = sum(a > 0 and b == 0 for _, a, b in sizes)
    assert impact[:3] == (sum(a == 0 for _, a, _ in sizes), sum(b == 0 for *_, b in sizes), missed)


def test_attendance_trend_and_spend(spark, case):
    root, rows, resolved = case
    pairs = plain_rules.attendance(resolved)
    month = {p.product_id: p.product_date[:7] for p in rows["product_catalogue"] if p.product_type == "Match"}
    fixtures, came = Counter(month.values()), Counter((f, month[p]) for f, p in pairs if p in month)
    holders = plain_rules.compared(rows["product_catalogue"], rows["ticket_line"], [], [])
    _same(jobs.holder_attendance_trend(spark, root), [(f, m, n, came[f, m]) for f in holders for m, n in fixtures.items()])
    spend = jobs.cashless_spend_per_attendee(spark, root).collect()
    payments = {r.cashless_id: r.value_cents or 0 for r in rows["cashless_transaction"]}
    assert sum(r.payments for r in spend) == len(payments)
    assert sum(r.total_cents for r in spend) == sum(payments.values())
    assert {(r.fan_id, r.product_id) for r in spend if r.link == "attendee"} == {p for p in pairs if p[1] is not None}


def test_person_records(spark, case):
    root, rows, resolved = case
    pairs = plain_rules.attendance(resolved)
    named = {c.cashless_id: (re.fullmatch(r"(?is)ORD-26-([0-9]+)-[0-9]+(\|.*)?", (c.order_reference or "").strip(" ")), c.value_cents or 0) for c in rows["cashless_transaction"]}
    spend = Counter()
    for found, cents in named.values():
        if found and int(found[1]) < 2**63:
            spend[int(found[1])] += cents
    emails = {f.fan_id: "".join(c.lower() if c.isascii() else c for c in (f.email or "").strip(" ")) or None for f in rows["fan"]}
    ids = {*emails, *spend, *(line.purchaser_fan_id for line in rows["ticket_line"]), *(f for f, _ in pairs)} - {None}
    first = {}
    for i in sorted(ids):
        first.setdefault(emails.get(i) or i, i)
    of = {i: first[emails.get(i) or i] for i in ids}
    types = {p.product_id: p.product_type for p in rows["product_catalogue"]}
    tickets = Counter(of[line.purchaser_fan_id] for line in rows["ticket_line"] if types.get(line.product_id) == "SeasonTicket" and line.purchaser_fan_id is not None)
    visits = Counter(person for person, _ in {(of[f], p) for f, p in pairs if types.get(p) == "Match"})
    spent = Counter()
    for i, cents in spend.items():
        spent[of[i]] += cents
    sizes = Counter(of.values())
    in_crm = {of[i] for i in emails}
    _same(jobs.fan_record_build(spark, root), [(p, sizes[p], p in in_crm, emails.get(p), tickets[p], visits[p], spent[p]) for p in sizes])


def test_attendance_correction(spark, case, scratch_dir):
    root, rows, resolved = case
    after = plain_rules.attendance(resolved)
    before = plain_rules.attendance(plain_rules.resolve(rows["access_scan"], rows["ticket_line"], [t for t in rows["ticket_transfer"] if t.product_id is not None]))
    scans, lines, transfers = (load_table(spark, root, t) for t in ("access_scan", "ticket_line", "ticket_transfer"))
    shares, late = transfers.filter("product_id IS NOT NULL"), transfers.filter("product_id IS NULL")
    layer.write_attendance(scans, lines, shares, scratch_dir)
    _same(layer.correct_attendance(scans, lines, shares, late, scratch_dir), [(*p, "added") for p in after - before] + [(*p, "removed") for p in before - after])


def test_known_transfers_correct_nothing(spark, case, scratch_dir):
    root = case[0]
    scans, lines, transfers = (load_table(spark, root, t) for t in ("access_scan", "ticket_line", "ticket_transfer"))
    layer.write_attendance(scans, lines, transfers, scratch_dir)
    assert layer.correct_attendance(scans, lines, transfers, transfers.filter("product_id IS NULL"), scratch_dir).isEmpty()
    _same(spark.read.parquet(f"{scratch_dir}/attendance").drop("tickets"), plain_rules.attendance(case[2]))


def test_renewal_risk(spark, case):
    root, rows, resolved = case
    latest = plain_rules.window(rows["product_catalogue"])
    earlier = plain_rules.window(rows["product_catalogue"], None) - latest
    pairs = plain_rules.attendance(resolved)
    came, before = {f for f, p in pairs if p in latest}, Counter(f for f, p in pairs if p in earlier)
    holders = plain_rules.compared(rows["product_catalogue"], rows["ticket_line"], [], [])
    risks = {r.fan_id: r for r in jobs.renewal_risk_scores(spark, root).collect()}
    assert {f: r.lapsed for f, r in risks.items()} == {f: int(f not in came) for f in holders}
    by_visits = {before[f]: r.risk for f, r in risks.items()}
    assert all(0 < r.risk < 1 and r.risk == by_visits[before[f]] for f, r in risks.items())
    ordered = [by_visits[k] for k in sorted(by_visits)]
    assert ordered == sorted(ordered, reverse=True) and len(set(ordered)) == len(ordered)
    # The chances are right on average, too, up to what changes from one match to the next.
    if len(risks) > 1000:
        assert abs(sum(r.risk - r.lapsed for r in risks.values())) < 0.1 * len(risks)


def _persons(rows):
    """``{fan_id: person_id}`` of the fans that share an email."""
    emails = {f.fan_id: "".join(c.lower() if c.isascii() else c for c in (f.email or "").strip(" ")) for f in rows["fan"]}
    least = {}
    for fan in sorted(emails):
        least.setdefault(emails[fan], fan)
    return {f: least[e] for f, e in emails.items() if e}


def test_introductions(spark, case):
    root, rows, resolved = case
    matches = [p for _, p in sorted((p.product_date, p.product_id) for p in rows["product_catalogue"] if p.product_type == "Match")]
    at = {p: i for i, p in enumerate(matches)}
    pairs = [(f, p) for f, p in plain_rules.attendance(resolved) if p in at]
    first = {f: min(at[p] for g, p in by) for f, by in groupby(sorted(pairs), key=lambda x: x[0])}
    buyers = {f: set() for f in first}
    for r in resolved:
        if r["fan"] in first and r["product_id"] == matches[first[r["fan"]]]:
            buyers[r["fan"]].add(r["purchaser"])
    by = {f: None if f in b else min((x for x in b if x in first and first[x] < first[f]), default=None) for f, b in buyers.items()}
    brought, everyone = Counter(x for x in by.values() if x is not None), Counter()
    for fan in first:
        while (fan := by[fan]) is not None:
            everyone[fan] += 1
    _same(jobs.fan_introductions(spark, root), [(f, matches[first[f]], by[f], brought[f], everyone[f]) for f in first])


def test_person_values(spark, case):
    root, rows, resolved = case
    dates = {p.product_id: p.product_date for p in rows["product_catalogue"] if p.product_type == "Match"}
    person = _persons(rows)
    last = {}
    for fan, product in plain_rules.attendance(resolved):
        if product in dates:
            last[person.get(fan, fan)] = max(last.get(person.get(fan, fan), ""), dates[product])
    records = {r.person_id: (last.get(r.person_id, ""), r.matches_attended, r.spend_cents) for r in jobs.fan_record_build(spark, root).collect()}
    ordered = [sorted(column) for column in zip(*records.values(), strict=True)]
    expected = [(p, v[0] or None, *(1 + 5 * bisect_left(o, x) // len(records) for o, x in zip(ordered, v, strict=True))) for p, v in records.items()]
    _same(jobs.person_value_scores(spark, root), expected)


def test_timeline(spark, case):
    root, rows, _ = case
    person = _persons(rows)
    found = jobs.person_timeline_build(spark, root).collect()
    counted = Counter((r.event, r.source_id) for r in found)
    assert {s for e, s in counted if e == "bought"} == {x.ticket_line_id for x in rows["ticket_line"] if x.purchaser_fan_id is not None}
    assert {s for e, s in counted if e == "received"} == {x.ticket_line_id for x in rows["ticket_transfer"] if x.to_fan_id is not None}
    by_person = {p: list(events) for p, events in groupby(sorted(found, key=lambda r: (r.person_id, r.position)), key=lambda r: r.person_id)}
    assert all(person.get(p, p) == p for p in by_person)
    late = dt.datetime.max
    for events in by_person.values():
        assert [r.position for r in events] == list(range(1, len(events) + 1))
        keys = [(r.event_at or late, r.event, r.source_id is None, r.source_id or 0, r.product_id is None, r.product_id or 0) for r in events]
        assert keys == sorted(set(keys))


def test_erasure_leaves_all_other_attendance(spark, case, scratch_dir):
    root, rows, resolved = case
    estate = load_estate(spark, root)
    person = _persons(rows)
    asked = {f.fan_id for f in rows["fan"] if f.fan_id % 20 == 0}
    covered = asked | {f for f, p in person.items() if p in {person[a] for a in asked if a in person}}
    report = {r.table_name: tuple(r)[1:] for r in layer.fan_erasure_run(estate, estate.fan.filter("fan_id % 20 = 0"), scratch_dir).collect()}
    lines = sum(x.purchaser_fan_id in covered for x in rows["ticket_line"])
    moves = sum(x.from_fan_id in covered or x.to_fan_id in covered for x in rows["ticket_transfer"])
    assert report["fan"] == (len(rows["fan"]), len(covered), 0)
    assert report["ticket_line"] == (len(rows["ticket_line"]), 0, lines) and report["ticket_transfer"] == (len(rows["ticket_transfer"]), 0, moves)
    new_lines, new_moves, cashless = (spark.read.parquet(f"{scratch_dir}/{t}") for t in ("ticket_line", "ticket_transfer", "cashless_transaction"))
    attended = {tuple(r) for r in resolution.fan_fixture_attendance(resolution.resolve_scans(estate.access_scan, new_lines, new_moves)).collect()}
    nobody = {f for f, _ in attended} - {f for f, _ in plain_rules.attendance(resolved)}
    assert len(nobody) == 1
    assert attended == {(nobody_id if f in covered else f, p) for nobody_id in nobody for f, p in plain_rules.attendance(resolved)}
    assert cashless.agg(F.sum("value_cents")).first()[0] == sum(c.value_cents or 0 for c in rows["cashless_transaction"])
