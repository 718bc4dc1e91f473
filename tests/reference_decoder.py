"""A plain-Python decoder of reading payloads, used as an independent check of the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json

MEASURES = ("co", "humidity", "lpg", "smoke", "temp")
FIELDS = ("ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp")
_SPECIAL = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def _ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def _measure(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return _SPECIAL.get(v)
    return None


def decode(payload: bytes | None) -> tuple:
    """The nine reading fields of one payload under the decoding rules."""
    if payload is None:
        return (None,) * 9
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return (None,) * 9
    if not isinstance(obj, dict):
        return (None,) * 9
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f == "ts":
            out.append(_ts(v))
        elif f == "device":
            out.append(v if isinstance(v, str) else None)
        elif f in MEASURES:
            out.append(_measure(v))
        else:
            out.append(v if isinstance(v, bool) else None)
    return tuple(out)
