"""Pack texts into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence it fills best. If
none has room, a new one is opened, of the length that costs least for each
token that the remaining pieces fill in it, by a trial. In the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.words import saved

#: Rows packed together, on average. Sequences are filled within such a group, so few stay open at its end.
GROUP_ROWS = 20_000


def filled(capacity: int, lengths: int, count: dict[int, int]) -> int:
    """Tokens that go into ``capacity``, longest pieces first; bit i of ``lengths`` is set while ``count[i]`` is above zero."""
    room = capacity
    while fitting := lengths & ((2 << room) - 1):
        length = fitting.bit_length() - 1
        room -= length * min(count[length], room // length)
        lengths = fitting ^ (1 << length)
    return capacity - room


def best_fit(lengths: list[int], capacities: list[int], costs: list[float]) -> tuple[list[int], list[int]]:
    """The bin of each length (given longest first, none above the largest capacity) and each bin's final capacity."""
    count = dict(Counter(lengths))  # pieces still to be placed
    remaining = sum(1 << length for length in count)
    room: dict[int, list[int]] = {}  # free space -> open bins with so much
    free = 0  # bit i is set while room[i] has a bin
    bins, sizes, spare = [], [], []
    for length in lengths:
        count[length] -= 1
        if not count[length]:
            remaining ^= 1 << length
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            cheapest = min((cost / (length + filled(c - length, remaining, count)), -c, c) for c, cost in zip(capacities, costs) if c >= length)
            chosen, space = len(sizes), cheapest[2]
            sizes.append(space)
            spare.append(space)
        space -= length
        spare[chosen] = space
        room.setdefault(space, []).append(chosen)
        free |= 1 << space
        bins.append(chosen)
    return bins, [min(c for c in capacities if c >= size - free_) for size, free_ in zip(sizes, spare)]


def pack_sequences(df: DataFrame, key: str, length: str, capacities: dict[int, float]) -> DataFrame:
    """Assign every row's tokens to sequences.

    ``capacities`` gives the permitted sequence lengths with the cost of one
    sequence. Rows longer than the longest are cut into pieces of that length
    and a rest. Returns for each piece ``key``, ``piece`` (from 0), ``start`` and
    ``length`` in tokens, ``sequence``, its ``capacity`` and the piece's
    ``offset`` in it. Rows of null or no length take no room and are left out.
    Equal inputs are packed alike in every run.
    """
    sizes = sorted(capacities)
    most, costs = sizes[-1], [capacities[c] for c in sizes]
    rows = df.select(F.col(key).alias("key"), F.col(length).cast("long").alias("n"))
    # Lengths may be costly to come by, and they are read twice.
    rows = saved(rows, "lengths").where("n > 0")
    groups = max(1, rows.count() // GROUP_ROWS)
    key_type = rows.schema["key"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "descending"), ("key", "ascending")])
        n = table["n"].to_numpy()
        pieces = -(-n // most)
        row = np.repeat(np.arange(len(n)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(n[row] - piece * most, most)
        order = np.argsort(-size, kind="stable")
        bins, capacity = best_fit(size[order].tolist(), sizes, costs)
        row, piece, size, bins = row[order], piece[order], size[order], np.array(bins)
        by_bin = np.argsort(bins, kind="stable")
        row, piece, size, bins = row[by_bin], piece[by_bin], size[by_bin], bins[by_bin]
        before = np.cumsum(size) - size
        return pa.table({
            "key": table["key"].take(pa.array(row)), "piece": piece, "start": piece * most, "length": size,
            "sequence": bins + (table["part"][0].as_py() << 32), "capacity": np.array(capacity)[bins],
            "offset": before - before[np.searchsorted(bins, bins)],
        })

    out = f"key {key_type}, piece long, start long, length long, sequence long, capacity long, offset long"
    part = F.pmod(F.xxhash64("key", "n"), F.lit(groups)).alias("part")
    return rows.select("key", "n", part).groupBy("part").applyInArrow(pack, out).withColumnRenamed("key", key)
