"""The attendance rules in plain Python, over small tables, to compare Spark's results with."""

from __future__ import annotations

from collections import defaultdict


def resolve(scans, lines, transfers):
    """One dict per resolved row, from lists of Rows."""
    by_barcode, shares, wholes = defaultdict(list), defaultdict(list), defaultdict(list)
    for line in lines:
        by_barcode[line.ticket_identifier].append(line)
    for t in transfers:
        if t.product_id is None:
            wholes[t.ticket_line_id].append(t)
        else:
            shares[t.ticket_line_id, t.product_id].append(t)
    out = []
    for s in scans:
        seen = {"scan_id": s.scan_id, "product_id": s.product_id, "ticket_identifier": s.ticket_identifier}
        found = [] if s.ticket_identifier is None else by_barcode[s.ticket_identifier]
        if not found:
            kind = "no_identifier" if s.ticket_identifier is None else "orphan_identifier"
            out.append(seen | {"line": None, "purchaser": None, "share": None, "whole": None, "fan": None, "outcome": f"unattributable_{kind}"})
        for line in found:
            for share in shares[line.ticket_line_id, s.product_id] if s.product_id is not None and shares[line.ticket_line_id, s.product_id] else [None]:
                for whole in wholes[line.ticket_line_id] or [None]:
                    lent, moved = share and share.to_fan_id, whole and whole.to_fan_id
                    fan, outcome = next((f, o) for f, o in ((lent, "seat_share"), (moved, "transfer"), (line.purchaser_fan_id, "purchaser")) if f is not None or o == "purchaser")
                    out.append(seen | {"line": line.ticket_line_id, "purchaser": line.purchaser_fan_id, "share": lent, "whole": moved, "fan": fan, "outcome": f"resolved_{outcome}"})
    return out


def attendance(resolved):
    """Distinct (fan, product) pairs."""
    return {(r["fan"], r["product_id"]) for r in resolved if r["fan"] is not None}


def window(products, n=4):
    matches = sorted(((p.product_date, p.product_id) for p in products if p.product_type == "Match"), reverse=True)
    return {p for _, p in matches[:n]}


def compared(products, lines, scans, attended, n=4):
    """``{holder: (naive fixtures, resolved fixtures)}`` over the latest ``n`` matches."""
    latest = window(products, n)
    season = {p.product_id for p in products if p.product_type == "SeasonTicket"}
    scanned = defaultdict(set)
    for s in scans:
        if s.product_id in latest and s.ticket_identifier is not None:
            scanned[s.ticket_identifier].add(s.product_id)
    naive = defaultdict(set)
    for line in lines:
        if line.product_id in season and line.purchaser_fan_id is not None:
            naive[line.purchaser_fan_id] |= scanned[line.ticket_identifier]
    came = defaultdict(set)
    for fan, product in attended:
        if product in latest:
            came[fan].add(product)
    return {fan: (naive[fan], came[fan]) for fan in naive}
