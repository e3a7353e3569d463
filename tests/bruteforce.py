"""Plain-Python versions of the loader's rules, for brute-force comparison."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NUM = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
HISTORY = ["week_from", "open", "high", "low", "close", "volume", "symbol", "avg", "pk"]


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def midpoint(o, c):
    if o is None or c is None:
        return None
    m = (o + c) / 2
    if abs(m) >= 1e14:
        return None
    return float(Decimal(repr(m)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def key(symbol, week_from):
    return None if symbol is None or week_from is None else symbol + week_from


def member_name(series):
    return "Monthly Time Series" if series == "monthly" else "Weekly Time Series"


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


def usable_entries(payload):
    """The deduplicated member of a usable response, else None."""
    if payload["status"] != 200 or payload["body"] is None:
        return None
    try:
        doc = json.loads(payload["body"])
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    member = doc.get(member_name(payload["series"]))
    if not isinstance(member, dict) or not member:
        return None
    return member


def raw_bars(payload):
    member = usable_entries(payload)
    if member is None:
        return []
    out = []
    for label, fields in member.items():
        fields = fields if isinstance(fields, dict) else {}
        vals = [_text(fields.get(f)) for f in FIELDS]
        out.append(dict(week_from=label, symbol=payload["symbol"], **dict(zip(["open", "high", "low", "close", "volume"], vals))))
    return out


def conform(bar):
    o, c = number(bar["open"]), number(bar["close"])
    return dict(
        week_from=bar["week_from"], open=o, high=bar["high"], low=bar["low"], close=c,
        volume=bar["volume"], symbol=bar["symbol"], avg=midpoint(o, c), pk=key(bar["symbol"], bar["week_from"]),
    )


def batch_ok(conformed):
    for r in conformed:
        if any(r[c] is None for c in HISTORY[:-1]):
            return False
        if any(r[c] is not None and len(r[c]) > 256 for c in ["week_from", "high", "low", "volume", "symbol", "pk"]):
            return False
    return True


def apply_batch(history, batch):
    keys = {r["pk"] for r in batch if r["pk"] is not None}
    return [r for r in history if r["pk"] is None or r["pk"] not in keys] + list(batch)


def as_tuples(records):
    return sorted((tuple(r[c] for c in HISTORY) for r in records), key=repr)
