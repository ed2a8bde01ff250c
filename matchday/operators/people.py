"""What the four systems together say about people: duplicates, ticket chains, habits and spend."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.datetimes import with_clean_datetime
from matchday.operators.segments import WINDOW_SIZE, ranked_matches
from matchday.session import cut_lineage

#: An order reference that names a fan: ``ORD-26-<fan id>-<product id>``, then nothing or ``|`` and more.
ORDER_PATTERN = r"(?is)\AORD-26-([0-9]+)-[0-9]+(?:\|.*)?\z"


#: How alike a holder's visits are taken to be where earlier matches can't tell: between 0 (all
#: holders come equally often) and 1 (each comes always or never).
USUAL_LIKENESS = 0.3


def _fan_emails(fans: DataFrame) -> DataFrame:
    """``fan_id, email`` of the fans that have one, without outer spaces and in lower case."""
    email = F.translate(F.trim("email", F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return fans.select("fan_id", email.alias("email")).filter(F.col("email") != "")


def duplicate_fan_emails(fans: DataFrame) -> DataFrame:
    """Fan ids whose email others have too, apart from case and outer spaces: ``fan_id, email, fans``.

    These are the CRM's duplicates, which split one person's history. Missing and blank emails
    never match.
    """
    known = _fan_emails(fans)
    shared = known.groupBy("email").agg(F.count(F.lit(1)).alias("fans")).filter(F.col("fans") > 1)
    return known.join(shared, "email").select("fan_id", "email", "fans")


def final_ticket_holders(transfers: DataFrame) -> DataFrame:
    """Who keeps each ticket that was handed over whole: ``ticket_line_id, hand_overs, final_fan_id``.

    The final holder is the one recipient who hands the ticket to nobody. If there is none (the
    ticket came back) or more than one (the records disagree), nobody is guessed. Repeated rows
    count once; pending transfers and those to oneself don't count.
    """
    whole = transfers.filter("product_id IS NULL AND ticket_line_id IS NOT NULL AND to_fan_id IS NOT NULL")
    pairs = whole.filter(~F.col("from_fan_id").eqNullSafe(F.col("to_fan_id"))).select("ticket_line_id", "from_fan_id", "to_fan_id").distinct()
    got = F.struct(F.col("to_fan_id").alias("fan_id"), F.lit(1).alias("got"), F.lit(0).alias("gave"))
    gave = F.struct(F.col("from_fan_id").alias("fan_id"), F.lit(0).alias("got"), F.lit(1).alias("gave"))
    roles = pairs.select("ticket_line_id", F.inline(F.array(got, gave)))
    # By fan first: a ticket that changed hands very often is then already small.
    fans = roles.groupBy("ticket_line_id", "fan_id").agg(F.sum("got").alias("got"), F.sum("gave").alias("gave"))
    keeps = (F.col("got") > 0) & (F.col("gave") == 0)
    tickets = fans.groupBy("ticket_line_id").agg(
        F.sum("got").alias("hand_overs"), F.count_if(keeps).alias("_keepers"), F.min(F.when(keeps, F.col("fan_id"))).alias("_keeper")
    )
    return tickets.select("ticket_line_id", "hand_overs", F.when(F.col("_keepers") == 1, F.col("_keeper")).alias("final_fan_id"))


def holder_attendance_trend(holders: DataFrame, products: DataFrame, attendance: DataFrame) -> DataFrame:
    """Each season-ticket holder's attendance by month: ``fan_id, month, fixtures, fixtures_attended``.

    Every month with a match has a row for every holder. The list of months is collected; the
    catalogue bounds it.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id", F.substring("product_date", 1, 7).alias("month"))
    months = matches.groupBy("month").agg(F.count(F.lit(1)).alias("fixtures")).orderBy("month").collect()
    each = [F.struct(F.lit(m.month).alias("month"), F.lit(m.fixtures).cast("long").alias("fixtures")) for m in months]
    rows = F.array(*each) if each else F.array().cast("array<struct<month:string,fixtures:bigint>>")
    grid = holders.select("fan_id").filter("fan_id IS NOT NULL").distinct().select("fan_id", F.inline(rows))
    attended = attendance.join(F.broadcast(matches), "product_id").groupBy("fan_id", "month").agg(F.count(F.lit(1)).alias("_attended"))
    return grid.join(attended, ["fan_id", "month"], "left").select(
        "fan_id", "month", "fixtures", F.coalesce("_attended", F.lit(0)).cast("long").alias("fixtures_attended")
    )


def _named_fan() -> Column:
    """The fan id that ``order_reference`` names, NULL if none."""
    return F.regexp_extract(F.trim("order_reference", F.lit(" ")), ORDER_PATTERN, 1).try_cast("bigint")


def _payments(cashless: DataFrame) -> DataFrame:
    """``cashless_id, product_id, fan_id, value_cents, occurred_at`` of every payment once; ``fan_id`` is who its reference names, if anyone."""
    return cashless.dropDuplicates(["cashless_id"]).select("cashless_id", "product_id", _named_fan().alias("fan_id"), "value_cents", "occurred_at")


def cashless_spend_per_attendee(cashless: DataFrame, attendance: DataFrame) -> DataFrame:
    """Cashless payments by match and attendee: ``product_id, fan_id, link, payments, total_cents``.

    ``attendee`` rows exist for everyone who attended a match, payments or not. What can't be tied
    to an attendee stays visible per product: ``not_attending`` for payments that name a fan who
    wasn't there, ``unreferenced`` for those that name nobody. Re-sent payments count once, and each
    counts in exactly one row.
    """
    spent = _payments(cashless).groupBy("product_id", "fan_id").agg(F.count(F.lit(1)).alias("_payments"), F.sum("value_cents").alias("_cents"))
    there = attendance.filter("product_id IS NOT NULL").select("product_id", "fan_id", F.lit(True).alias("_there"))
    joined = there.join(spent, ["product_id", "fan_id"], "full")
    link = F.when(F.col("_there"), "attendee").when(F.col("fan_id").isNotNull(), "not_attending").otherwise("unreferenced")
    rows = joined.select("product_id", F.when(F.col("_there"), F.col("fan_id")).alias("fan_id"), link.alias("link"), "_payments", "_cents")
    return rows.groupBy("product_id", "fan_id", "link").agg(
        F.coalesce(F.sum("_payments"), F.lit(0)).cast("long").alias("payments"), F.coalesce(F.sum("_cents"), F.lit(0)).cast("long").alias("total_cents")
    )


def fan_facts(fans: DataFrame, lines: DataFrame, holders: DataFrame, attendance: DataFrame, cashless: DataFrame) -> DataFrame:
    """What the systems know about each fan id: ``fan_id, in_crm, email, season_tickets, spend_cents``.

    An id counts wherever it turns up: in the CRM, as a purchaser, as an attendee or in the order
    reference of a payment.
    """
    emails = _fan_emails(fans).groupBy("fan_id").agg(F.min("email").alias("email"))
    tickets = holders.groupBy("fan_id").agg(F.count_distinct("ticket_line_id").alias("season_tickets"))
    spend = _payments(cashless).groupBy("fan_id").agg(F.sum("value_cents").alias("spend_cents"))
    parts = [emails, tickets, spend, lines.select(F.col("purchaser_fan_id").alias("fan_id")), attendance.select("fan_id")]
    every = fans.select("fan_id", F.lit(True).alias("in_crm"))
    for part in parts:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.filter("fan_id IS NOT NULL").groupBy("fan_id").agg(
        F.coalesce(F.bool_or("in_crm"), F.lit(False)).alias("in_crm"),
        F.min("email").alias("email"),
        F.coalesce(F.sum("season_tickets"), F.lit(0)).alias("season_tickets"),
        F.coalesce(F.sum("spend_cents"), F.lit(0)).alias("spend_cents"),
    )


def same_person(facts: DataFrame) -> DataFrame:
    """``facts`` with a ``person_id``: the smallest of the fan ids that share the email, or the id itself.

    Only emails that several ids have are joined, so ids without one don't gather in one task.
    """
    shared = facts.filter("email IS NOT NULL").groupBy("email").agg(F.min("fan_id").alias("person_id"), F.count(F.lit(1)).alias("_ids"))
    others = facts.join(shared.filter("_ids > 1"), "email").filter("fan_id != person_id").select("fan_id", "person_id")
    return facts.join(others, "fan_id", "left").withColumn("person_id", F.coalesce("person_id", "fan_id"))


def person_records(facts: DataFrame, products: DataFrame, attendance: DataFrame) -> DataFrame:
    """One row for each ``person_id`` of ``facts``, with tickets, visits and spend of all their fan ids.

    A match that two ids of one person attended counts once.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id")
    visits = attendance.join(F.broadcast(matches), "product_id", "left_semi").join(facts.select("fan_id", "person_id"), "fan_id")
    attended = visits.groupBy("person_id").agg(F.count_distinct("product_id").alias("matches_attended"))
    people = facts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("fan_ids"),
        F.bool_or("in_crm").alias("in_crm"),
        F.min("email").alias("email"),
        F.sum("season_tickets").alias("season_tickets"),
        F.sum("spend_cents").alias("spend_cents"),
    )
    return people.join(attended, "person_id", "left").select(
        "person_id", "fan_ids", "in_crm", "email", "season_tickets", F.coalesce("matches_attended", F.lit(0)).alias("matches_attended"), "spend_cents"
    )


def renewal_risk(holders: DataFrame, products: DataFrame, attendance: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Each season-ticket holder's risk of missing all of the latest ``n`` matches: ``fan_id, risk, lapsed``.

    Each holder is taken to come to any match with a chance of their own, and these chances to
    follow a beta distribution. Its mean and spread are learned from all holders' attendance before
    the window; the risk is then the chance, given how often a holder came until then, that they
    stay away ``n`` times. The window's own attendance only decides ``lapsed``.
    """
    ranks = ranked_matches(products)
    visits = attendance.join(F.broadcast(ranks), "product_id").groupBy("fan_id")
    visits = visits.agg(F.count_if(F.col("rank") > n).alias("_before"), F.count_if(F.col("rank") <= n).alias("_latest"))
    known = holders.select("fan_id").filter("fan_id IS NOT NULL").distinct().join(visits, "fan_id", "left").fillna(0, ["_before", "_latest"])
    matches = ranks.count()
    window, before = min(n, matches), max(0, matches - n)
    seen = known.agg(F.count(F.lit(1)).alias("fans"), F.sum("_before").alias("visits"), F.var_pop("_before").alias("spread")).first()
    mean = ((seen.visits or 0) + 1) / (seen.fans * before + 2)
    likeness = USUAL_LIKENESS
    if before > 1 and seen.fans:
        likeness = (seen.spread / (before * mean * (1 - mean)) - 1) / (before - 1)
    weight = 1 / min(0.99, max(0.01, likeness)) - 1
    risk = F.lit(1.0)
    for i in range(window):
        risk = risk * (F.lit(weight * (1 - mean) + before + i) - F.col("_before")) / F.lit(weight + before + i)
    return known.select("fan_id", risk.alias("risk"), (F.col("_latest") == 0).cast("int").alias("lapsed"))


def levels(rows: DataFrame, value: str, n: int = 5) -> Column:
    """Each row's level from 1 to ``n``: one more than the whole part of ``n`` times the share of rows with a smaller ``value``.

    NULL is smaller than any value. Rows are counted by value first. The values are then sorted over
    all partitions and added up inside each, so no task sees them all; only the least value of each
    level comes to the driver.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = cut_lineage(counts.orderBy(F.asc_nulls_first(value)).withColumn("_part", F.spark_partition_id()))
    parts = ordered.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier.orderBy("_part")), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("_n").over(earlier.partitionBy("_part").orderBy(F.asc_nulls_first(value))), F.lit(0))
    smaller = ordered.withColumn("_inside", inside).join(F.broadcast(before), "_part").withColumn("_smaller", F.col("_before") + F.col("_inside"))
    total = rows.count()
    found = smaller.groupBy(F.floor(F.lit(n) * F.col("_smaller") / F.lit(max(total, 1))).cast("int").alias("level")).agg(F.min(value).alias("least")).collect()
    level = F.lit(1)
    for r in sorted(found, key=lambda r: r.level):
        if r.level and r.least is not None:
            level = F.when(F.col(value) >= F.lit(r.least), r.level + 1).otherwise(level)
    return level.cast("int")


def person_values(persons: DataFrame, facts: DataFrame, products: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every person scored from 1 to 5 by how recently they came, how often, and how much they spent.

    ``persons`` are :func:`person_records`, and ``facts`` say which fan ids are whose. Returns
    ``person_id, last_match, recency, frequency, spend``; equal values get equal scores.
    """
    dates = products.filter(F.col("product_type") == "Match").groupBy("product_id").agg(F.max("product_date").alias("product_date"))
    visits = attendance.join(F.broadcast(dates), "product_id").join(facts.select("fan_id", "person_id"), "fan_id")
    latest = visits.groupBy("person_id").agg(F.max("product_date").alias("last_match"))
    known = cut_lineage(persons.select("person_id", "matches_attended", "spend_cents").join(latest, "person_id", "left"))
    scores = {"recency": "last_match", "frequency": "matches_attended", "spend": "spend_cents"}
    return known.select("person_id", "last_match", *[levels(known, value).alias(name) for name, value in scores.items()])


def introductions(products: DataFrame, resolved: DataFrame) -> DataFrame:
    """Who brought each fan to their first match: ``fan_id, first_match, introduced_by, brought, brought_in_all``.

    The introducer bought the ticket that the fan came in on, and had been to an earlier match
    themselves; a fan who came on a ticket of their own was brought by nobody. So each chain goes
    back in time, and no chain is longer than the list of matches: counts are passed up it one step
    a round, already added up per fan.
    """
    order = products.filter(F.col("product_type") == "Match").select("product_id", F.row_number().over(Window.orderBy("product_date", "product_id")).alias("_no"))
    at_matches = resolved.filter(F.col("resolution").startswith("resolved") & F.col("attendee_fan_id").isNotNull())
    entries = at_matches.join(F.broadcast(order), "product_id").select(F.col("attendee_fan_id").alias("fan_id"), "purchaser_fan_id", "product_id", "_no").distinct()
    first = entries.groupBy("fan_id").agg(F.min(F.struct("_no", "product_id")).alias("_first")).select("fan_id", "_first._no", F.col("_first.product_id").alias("first_match"))
    first = cut_lineage(first)
    buyers = entries.join(first.select("fan_id", "_no"), ["fan_id", "_no"])
    theirs = first.select(F.col("fan_id").alias("purchaser_fan_id"), F.col("_no").alias("_buyer_no"))
    known = buyers.join(theirs, "purchaser_fan_id", "left").groupBy("fan_id").agg(
        F.max(F.coalesce(F.col("purchaser_fan_id") == F.col("fan_id"), F.lit(False))).alias("_own"),
        F.min(F.when(F.col("_buyer_no") < F.col("_no"), F.col("purchaser_fan_id"))).alias("_by"),
    )
    links = cut_lineage(known.filter("NOT _own AND _by IS NOT NULL").select("fan_id", F.col("_by").alias("introduced_by")))
    step = links.groupBy(F.col("introduced_by").alias("fan_id")).agg(F.count(F.lit(1)).alias("n"))
    brought, steps = step.withColumnRenamed("n", "brought"), []
    while not (step := cut_lineage(step)).isEmpty():
        steps.append(step)
        step = step.join(links, "fan_id").groupBy(F.col("introduced_by").alias("fan_id")).agg(F.sum("n").alias("n"))
    every = first.select("fan_id", F.lit(0).cast("long").alias("n"))
    for step in steps:
        every = every.unionByName(step)
    totals = every.groupBy("fan_id").agg(F.sum("n").alias("brought_in_all"))
    found = first.join(links, "fan_id", "left").join(brought, "fan_id", "left").join(totals, "fan_id")
    return found.select("fan_id", "first_match", "introduced_by", F.coalesce("brought", F.lit(0)).alias("brought"), "brought_in_all")


def timeline(fans: DataFrame, lines: DataFrame, payments: DataFrame, transfers: DataFrame, resolved: DataFrame, cashless: DataFrame) -> DataFrame:
    """Each person's tickets bought and received, entries and payments in one order of time.

    Returns ``person_id, position, event, event_at, product_id, source_id``. ``resolved`` are resolved
    scans with their ``scanned_at``. Events without a readable time come last. Positions are counted
    per person and hour and then added up, so that a busy account's history isn't sorted in one task.
    """
    paid_at = payments.select("transaction_id", "payment_date")
    events = {
        "bought": lines.join(paid_at, "transaction_id", "left").select(F.col("purchaser_fan_id").alias("fan_id"), F.col("payment_date").alias("_at"), "product_id", F.col("ticket_line_id").alias("source_id")),
        "received": transfers.select(F.col("to_fan_id").alias("fan_id"), F.col("transferred_at").alias("_at"), "product_id", F.col("ticket_line_id").alias("source_id")),
        "entered": resolved.select(F.col("attendee_fan_id").alias("fan_id"), F.col("scanned_at").alias("_at"), "product_id", F.col("scan_id").alias("source_id")),
        "paid": _payments(cashless).select("fan_id", F.col("occurred_at").alias("_at"), "product_id", F.col("cashless_id").alias("source_id")),
    }
    every = None
    for name, rows in events.items():
        rows = rows.filter("fan_id IS NOT NULL").withColumn("event", F.lit(name))
        every = rows if every is None else every.unionByName(rows)
    shared = duplicate_fan_emails(fans)
    persons = shared.join(shared.groupBy("email").agg(F.min("fan_id").alias("person_id")), "email").select("fan_id", "person_id")
    named = every.join(persons, "fan_id", "left").withColumn("person_id", F.coalesce("person_id", "fan_id"))
    columns = ["person_id", "event", "event_at", "product_id", "source_id"]
    events = cut_lineage(with_clean_datetime(named, "_at", "event_at").select(*columns).distinct().withColumn("_hour", F.substring(F.col("event_at").cast("string"), 1, 13)))
    hours = events.groupBy("person_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("person_id").orderBy(F.asc_nulls_last("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(F.col("person_id").alias("_person"), F.col("_hour").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("person_id", "_hour").orderBy("event_at", "event", F.asc_nulls_last("source_id"), F.asc_nulls_last("product_id"))
    placed = events.withColumn("_place", F.row_number().over(inside))
    placed = placed.join(before, (F.col("person_id") == F.col("_person")) & F.col("_hour").eqNullSafe(F.col("_of")))
    return placed.select("person_id", (F.col("_before") + F.col("_place")).alias("position"), *columns[1:])


def with_shared_emails(fans: DataFrame, requested: DataFrame) -> DataFrame:
    """The ``fan_id`` of every request, and of all who share an email with one."""
    shared = duplicate_fan_emails(fans)
    emails = shared.join(requested.select("fan_id"), "fan_id", "left_semi").select("email").distinct()
    return requested.select("fan_id").union(shared.join(emails, "email", "left_semi").select("fan_id")).distinct()


def erased(fans: DataFrame, lines: DataFrame, transfers: DataFrame, cashless: DataFrame, covered: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the ``covered`` fans, each with a further column ``changed``.

    One new id below zero stands in for all of them, so that their visits are credited to nobody else.
    Order references that name them are blanked; nothing else changes.
    """
    named = _named_fan()
    ids = [(fans, F.col("fan_id")), (lines, F.col("purchaser_fan_id")), (transfers, F.least("from_fan_id", "to_fan_id")), (cashless, named)]
    lowest = min((r for table, c in ids if (r := table.agg(F.min(c)).first()[0]) is not None), default=0)
    nobody = F.lit(min(lowest, 0) - 1).cast("long")

    def replaced(table: DataFrame, fans_in: dict[str, Column], value: Column) -> DataFrame:
        """``table`` with ``value`` in each column whose fan, as ``fans_in`` tells, is covered."""
        for column, fan in fans_in.items():
            of = covered.select(F.col("fan_id").alias(f"_{column}"), F.lit(True).alias(f"_gone_{column}"))
            table = table.withColumn("_fan", fan).join(of, F.col("_fan") == F.col(f"_{column}"), "left").drop("_fan", f"_{column}")
        gone = {c: F.col(f"_gone_{c}").isNotNull() for c in fans_in}
        kept = [F.when(gone[c], value).otherwise(F.col(c)).alias(c) if c in gone else F.col(c) for c in table.columns if not c.startswith("_gone_")]
        return table.select(*kept, reduce(Column.__or__, gone.values()).alias("changed"))

    return {
        "fan": fans.join(covered, "fan_id", "left_anti").select(*fans.columns, F.lit(False).alias("changed")),
        "ticket_line": replaced(lines, {"purchaser_fan_id": F.col("purchaser_fan_id")}, nobody),
        "ticket_transfer": replaced(transfers, {c: F.col(c) for c in ("from_fan_id", "to_fan_id")}, nobody),
        "cashless_transaction": replaced(cashless, {"order_reference": named}, F.lit(None)),
    }
