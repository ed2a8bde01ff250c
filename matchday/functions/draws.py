"""Stable pseudo-random draws keyed by row content.

``rand(seed)`` depends on how rows fall into partitions, so a rerun with another partition
count would plant different defects. These draws depend only on a salt and a key:

* ``draw_hash(salt, x)``: the first 8 hex digits of ``md5(salt + ":" + x)`` as an integer
  in ``[0, 2^32)``;
* ``draw_unit(salt, x)``: ``draw_hash(salt, x) mod 10000``, a draw on a 1/10000 grid.

Integer keys enter the text in decimal. Equal keys always get equal draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("string")


def draw_hash(salt: str, *parts: Column | str) -> Column:
    """First 8 hex digits of ``md5(salt:part1[:part2...])`` as a BIGINT.

    Several parts are joined with ':' in the hashed text, so ``draw_hash('lend', a, b)``
    hashes ``'lend:' + a + ':' + b``.
    """
    pieces: list[Column] = [F.lit(salt)]
    for part in parts:
        pieces.extend([F.lit(":"), _text(part)])
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def draw_unit(salt: str, *parts: Column | str) -> Column:
    """``draw_hash(salt, ...) mod 10000``: compare with ``rate * 10000`` to draw at a rate."""
    return F.pmod(draw_hash(salt, *parts), F.lit(10000))
