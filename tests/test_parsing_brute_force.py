"""The amount and count readers agree with direct Python versions on many strings."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from rosterkit.functions import parse_amount, parse_legacy_amount, parse_whole_number

LIMIT = Decimal(10) ** 18
SCALE = {"M": 10**6, "K": 10**3, "": 1}


def fit(d):
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < LIMIT else None


def amount(s):
    if s is None:
        return None
    t = re.sub(r"[^a-zA-Z0-9.\-]", "", s)
    m = re.fullmatch(r"(-?[0-9]+(?:\.[0-9]+)?)([MK]?)", t)
    return fit(Decimal(m.group(1)) * SCALE[m.group(2)]) if m else None


def legacy(s):
    if s is None:
        return None
    t = re.sub(r"[^a-zA-Z0-9]", "", s)
    m = re.fullmatch(r"([0-9]+)([MK]?)", t)
    return fit(Decimal(m.group(1)) * SCALE[m.group(2)]) if m else None


def whole(s):
    if s is None:
        return None
    t = re.sub(r"[ \t\n\r\f\v]", "", s)
    if not re.fullmatch(r"[0-9]+", t) or int(t) > 2**31 - 1:
        return None
    return int(t)


def samples(n=3000, seed=11):
    rng = random.Random(seed)
    pieces = ["€", "-", ".", ",", " ", "\t", " ", "M", "K", "m", "k", "n/a", "0", "00",
              "7", "12", "95", "5", "999999999", "E3", "x"]
    out = [None, "", "€", "€M"]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))))
    return out


def test_readers_match_python(spark, ansi):
    texts = samples()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", parse_amount("t").alias("a"), parse_legacy_amount("t").alias("l"), parse_whole_number("t").alias("w")
    ).collect()
    mismatches = [
        (r.t, r.a, amount(r.t), r.l, legacy(r.t), r.w, whole(r.t))
        for r in got
        if (r.a, r.l, r.w) != (amount(r.t), legacy(r.t), whole(r.t))
    ]
    assert not mismatches[:5]
    assert sum(a is not None for a in map(amount, texts)) > 100
