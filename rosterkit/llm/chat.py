"""Repairing and rendering chat conversations.

Raw conversations have turns out of order: two user turns in a row, a missing
answer, a system prompt in the middle. A small automaton says which role may
follow which. For each conversation the cheapest repair is found by dynamic
programming over that automaton: turns are merged, relabelled, or preceded by
an empty turn. Then the repaired sequence is rendered.

A long conversation is handled in parts. Each part is first reduced to a
matrix of least costs between roles; the matrices give the roles at the seams,
and with those every part is repaired and rendered on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.tables import stored
from rosterkit.sources.tables import read_table

# Turn numbers in one part of a conversation, and most rows in a piece of a
# part that holds more than twice as many.
PART_TURNS = 512

# The role of the last turn; 0 is the start. What may follow each:
ROLES = ["", "system", "user", "assistant"]
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, RELABEL_UNKNOWN, INSERT = 1.0, 2.0, 1.0, 3.0

OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _steps(role: int) -> tuple[np.ndarray, dict[tuple[int, int], tuple[bool, int]]]:
    """For a turn of ``role``: least cost from each last role to each new one,
    and how: whether the turn is merged, and which empty turn goes before it."""
    costs, how = np.full((4, 4), np.inf), {}
    for last in range(4):
        for new in range(1, 4):
            change = 0.0 if new == role else RELABEL if role else RELABEL_UNKNOWN
            options = [(0.0, False, 0)] if new in NEXT[last] else []
            options += [(MERGE, True, 0)] if new == last else []
            options += [(INSERT, False, x) for x in NEXT[last] if new in NEXT[x]]
            if options:
                cost, merged, inserted = min(options)
                costs[last, new], how[last, new] = cost + change, (merged, inserted)
    return costs, how


STEPS = [_steps(role) for role in range(4)]


def role_number(role: str | None) -> int:
    """Number of a role's name; 0 for null and unknown names."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def span_costs(roles: list[int]) -> np.ndarray:
    """Least cost of repairing consecutive turns, from each role to each."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEPS[role][0][None]).min(axis=1)
    return total


def least_path(first: int, matrices: list[np.ndarray], last: int | None = None) -> list[int]:
    """Roles after each matrix on the cheapest way from ``first``."""
    costs = np.where(np.arange(4) == first, 0.0, np.inf)
    back = []
    for matrix in matrices:
        ways = costs[:, None] + matrix
        back.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    path = [int(costs.argmin()) if last is None else last]
    for came_from in reversed(back[1:]):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def render(turns: list[dict], first: int, last: int, ends: bool) -> dict:
    """Repair and render the turns of a part between two known roles.

    A turn is closed when the next one opens, so a turn merged over a seam
    stays one turn. Markers within texts are broken up.
    """
    roles = [role_number(t["role"]) for t in turns]
    state, out, counts = first, [], {"merged": 0, "relabelled": 0, "inserted": 0}
    for turn, role, new in zip(
        turns, roles, least_path(first, [STEPS[r][0] for r in roles], last), strict=True
    ):
        merged, inserted = STEPS[role][1][state, new]
        for opened in [inserted] * bool(inserted) + [new] * (not merged):
            out.append((CLOSE if state else "") + OPEN.format(ROLES[opened]))
            state = opened
        out.append(("\n\n" if merged else "") + (turn["text"] or "").replace("<|", "< |"))
        counts["merged"] += merged
        counts["inserted"] += bool(inserted)
        counts["relabelled"] += new != role
    return counts | {"text": "".join(out) + (CLOSE if ends else "")}


def in_pieces(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with a number ``piece`` that cuts crowded parts into runs of ``most`` rows.

    Pieces follow the order of the turns. Only crowded parts are sorted, over
    as many tasks as their rows need, also where rows are equal.
    """
    crowded = stored(
        rows.groupBy("conv_id", "part").count().filter(F.col("count") > 2 * most)
        .select(F.col("conv_id").alias("of"), F.col("part").alias("at"))
    )
    if crowded.isEmpty():
        return rows.withColumn("piece", F.lit(0).cast("long"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    keys = ["conv_id", "part", F.col("turn").asc_nulls_last(), "role", "text", "tie"]
    cut = (
        rows.join(crowded, same, "left_semi")
        .withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("piece", F.floor(F.monotonically_increasing_id() / most))
        .drop("tie")
    )
    rest = rows.join(crowded, same, "left_anti").withColumn("piece", F.lit(0).cast("long"))
    return rest.unionByName(stored(cut))


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair ``conv_id``, ``turn``, ``role``, ``text`` and render them.

    Returns a row per part of a conversation: ``conv_id``, ``part``, the
    numbers of turns that were merged, relabelled and inserted, and ``text``.
    A conversation of up to ``part_turns`` turns is one part; the texts of a
    longer one follow each other by ``part``. Turns go by number, those without
    a number last; turns of one number by role and text. Where many rows share
    few turn numbers, a part is cut into several. Exact repeats of a row count
    once, null text is empty, and an unknown or null role takes the one that
    fits. Rows with a null ``conv_id`` form one conversation; equal ones may
    come from different conversations, so each of them counts.
    """
    # Turns without a number are spread over parts of their own by their text.
    loose = F.lit(1 << 40) + F.pmod(F.xxhash64("text"), F.lit(1 << 10))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), loose).cast("long")
    given = turns.select("conv_id", "turn", "role", "text")
    rows = given.filter("conv_id IS NOT NULL").distinct().unionByName(given.filter("conv_id IS NULL"))
    rows = in_pieces(rows.withColumn("part", part), part_turns)
    order = [F.col("turn").isNull().alias("last"), "turn", "role"]
    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"

    def costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                span_costs([role_number(t["role"]) for t in part_of]).ravel().tolist()
                for part_of in batch.column("turns").to_pylist()
            ]
            columns = [batch.column(n) for n in ("conv_id", "part", "piece")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.float64()))], ["conv_id", "part", "piece", "costs"]
            )

    def seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch.column("parts").to_pylist():
                path = [0, *least_path(0, [np.reshape(p["costs"], (4, 4)) for p in parts])]
                at, pieces = [p["part"] for p in parts], [p["piece"] for p in parts]
                # Later pieces of a part push the numbers of what follows up.
                more = accumulate((a == b for a, b in zip(at, at[1:])), initial=0)
                numbers = [a + m for a, m in zip(at, more, strict=True)]
                ends = [int(k == len(parts) - 1) for k in range(len(parts))]
                found.append(list(zip(at, pieces, numbers, path[:-1], path[1:], ends, strict=True)))
            names = ["part", "piece", "number", "first", "final", "ends"]
            found = [[dict(zip(names, seam, strict=True)) for seam in x] for x in found]
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(found, kind)], ["conv_id", "seams"]
            )

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["merged", "relabelled", "inserted", "text"]
        for batch in batches:
            done = [
                render(row["turns"], row["first"], row["final"], bool(row["ends"]))
                for row in batch.select(["turns", "first", "final", "ends"]).to_pylist()
            ]
            kinds = [pa.int32()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("number")]
                + [pa.array([d[n] for d in done], k) for n, k in zip(names, kinds, strict=True)],
                ["conv_id", "part", *names],
            )

    grouped = rows.groupBy("conv_id", "part", "piece")
    matrices = grouped.agg(F.array_sort(F.collect_list(F.struct(*order))).alias("turns")).mapInArrow(
        costs, f"{conv_id}, part long, piece long, costs array<double>"
    )
    seam = "struct<part:long, piece:long, number:long, first:long, final:long, ends:long>"
    joints = (
        matrices.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("part", "piece", "costs"))).alias("parts"))
        .mapInArrow(seams, f"{conv_id}, seams array<{seam}>")
        .select(
            F.col("conv_id").alias("of"),
            F.inline("seams").alias("at", "at_piece", "number", "first", "final", "ends"),
        )
    )
    whole = grouped.agg(F.array_sort(F.collect_list(F.struct(*order, "text"))).alias("turns"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    return whole.join(joints, same & (F.col("piece") == F.col("at_piece"))).mapInArrow(
        texts, f"{conv_id}, part long, merged int, relabelled int, inserted int, text string"
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the ``conversations`` table, repaired and rendered."""
    return format_conversations(read_table(spark, folder, "conversations"))
