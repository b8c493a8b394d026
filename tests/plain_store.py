"""All requests applied to one store, one after the other: slow, but plain to read."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

MINUTES = dt.timedelta(minutes=15)


def same(one, two):
    return one is not None and two is not None and one.rstrip(" ").lower() == two.rstrip(" ").lower()


def number(value, kind=int):
    try:
        return kind(value.strip()) if value is not None else None
    except (ValueError, InvalidOperation):
        return None


def day(value):
    ok = value and re.fullmatch(r"\d{4}-\d\d-\d\d", value.strip())
    return number(value, dt.date.fromisoformat) if ok else None
