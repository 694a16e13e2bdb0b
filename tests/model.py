"""A plain-Python model of the feed load, message by message, for tests.

It restates the rules row by row with the standard library (ElementTree for
XML) so that the Spark jobs can be compared with an independent brute-force
version on small inputs.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from feedkeeper.layout import CREW_LAYOUT as L

BOM = "﻿"


def split_strip_bom(text, sep):
    if text is None:
        return None
    pieces = text.split(sep)
    out = []
    for i, p in enumerate(pieces):
        if p == "" and not (i == len(pieces) - 1 and text != ""):
            continue
        if p.startswith(BOM):
            p = p.lstrip(BOM).split(BOM)[0]
        out.append(p)
    return out


def envelope(text):
    outer = split_strip_bom(text, L.open_marker)
    second = outer[1] if len(outer) > 1 else None
    inner = split_strip_bom(second, L.close_marker) if second is not None else None
    payload = inner[0] if inner else None
    ok = len(outer) == 2 and inner is not None and len(inner) == 2
    return payload, ok


def _local(tag):
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(els, name):
    return "".join((c.text or "") for e in els for c in _children(e, name))


def parse(payload):
    """(header, flight, crew) as dicts/list of '' -defaulted text, or None when not XML."""
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return None
    sys_blocks = _children(root, L.header_block)
    fl_blocks = _children(root, L.parent_block)
    header = {f.lower(): _text(sys_blocks, f) for f in L.header_fields}
    flight = {f.lower(): _text(fl_blocks, f) for f in L.parent_fields}
    crew = []
    for block in _children(root, L.item_block):
        for e in _children(block, L.item_element):
            crew.append({f.lower(): _text([e], f) for f in L.item_fields})
    return header, flight, crew


def excluded(entry):
    return all(entry[k.lower()] == v for k, v in L.exclude.items())


def stored_rows(header, flight, crew):
    """(crew_pos, row dict of the 41 text columns with '' as None) per kept entry."""
    out = []
    for pos, e in enumerate(crew):
        if excluded(e):
            continue
        row = {**header, **flight, **{c: e[c] for c in L.stored_item_columns}}
        out.append((pos, {k: (None if v == "" else v) for k, v in row.items()}))
    return out


def assess(value: bytes, limits):
    """(status, reason, payload, ok, parsed, rows) for one non-empty delivery."""
    text = value.decode("utf-8", "replace")
    payload, ok = envelope(text)
    if payload is None:
        return -1, "envelope", payload, ok, None, []
    parsed = parse(payload)
    if parsed is None:
        return -1, "xml", payload, ok, None, []
    rows = stored_rows(*parsed)
    for _, r in rows:
        for c, lim in limits.items():
            v = r[c]
            if (lim.max_length is not None and v is not None and len(v) > lim.max_length) or (
                lim.not_null and v is None
            ):
                return -1, "rejected", payload, ok, parsed, rows
    return 1, None, payload, ok, parsed, rows


def load(target_rows, deliveries, limits, now):
    """Apply deliveries (dicts with message_id, received_at, value) in write order, row by row."""
    table = [dict(r) for r in target_rows]
    index = {}
    for i, r in enumerate(table):
        k = tuple(r[c] for c in L.key)
        if None not in k:
            index.setdefault(k, []).append(i)
    ordered = sorted((d for d in deliveries if d["value"]), key=lambda d: (d["received_at"], d["message_id"]))
    for d in ordered:
        status, _, _, _, _, rows = assess(d["value"], limits)
        if status != 1:
            continue
        for _, r in rows:
            k = tuple(r[c] for c in L.key)
            hits = index.get(k, []) if None not in k else []
            if hits:
                for i in hits:
                    table[i].update({c: r[c] for c in L.non_key_columns})
                    table[i]["update_time"] = now
            else:
                table.append({**r, "create_time": now, "update_time": now})
                if None not in k:
                    index[k] = [len(table) - 1]
    return table
