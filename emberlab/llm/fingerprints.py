"""Rolling-hash fingerprints of turn sequences that can be concatenated and split without rereading the turns.

A fingerprint is a struct of the turn count (`turns`), the character count (`chars`) and several Rabin-Karp
polynomial hashes modulo a prime. Fingerprints form a monoid under `product`, which gives the fingerprint of the
concatenated sequences. Each also has an `inverse`, which removes its sequence from a concatenation.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Most sequences are shifted by fewer than this many positions in either direction.
_POWER_TABLE_SIZE = 32


@dataclass(frozen=True)
class Fingerprints:
    """Builds fingerprint column expressions for a fixed set of hash functions. Methods take column names.

    The prime must stay below 2 ** 31 so that products and sums of residues do not overflow.
    """

    seed: int = 0
    lanes: int = 4
    prime: int = 2**31 - 1

    def empty(self) -> Column:
        return self._struct("0", "0", lambda lane: "0")

    def of_turn(self, role: str, text: str) -> Column:
        return self._struct(
            "1",
            f"length({text})",
            lambda lane: f"xxhash64({self.seed}, {lane}, {role}, {text})",
        )

    def product(self, left: str, right: str) -> Column:
        return self._struct(
            f"{left}.turns + {right}.turns",
            f"{left}.chars + {right}.chars",
            lambda lane: f"{left}.hash{lane} + {self._moved(right, lane, f'{left}.turns')}",
        )

    def inverse(self, col: str) -> Column:
        return self._struct(
            f"-{col}.turns",
            f"-{col}.chars",
            lambda lane: f"-{self._moved(col, lane, f'-{col}.turns')}",
        )

    def running_products(
        self, df: DataFrame, col: str, window: WindowSpec
    ) -> DataFrame:
        """Replace `col` with its exclusive (`before`) and inclusive (`through`) cumulative products over `window`."""
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        offsets_df = df.withColumn(
            "_earlier", F.sum(f"{col}.turns").over(cumulative) - F.col(f"{col}.turns")
        )
        sums = [
            F.sum(f"{col}.{field}").over(cumulative).alias(field)
            for field in ("turns", "chars")
        ] + [
            (
                F.sum(F.expr(self._moved(col, lane, "_earlier"))).over(cumulative)
                % self.prime
            ).alias(f"hash{lane}")
            for lane in range(self.lanes)
        ]
        products_df = offsets_df.withColumn("through", F.struct(*sums)).drop(
            col, "_earlier"
        )
        return products_df.withColumn(
            "before", F.coalesce(F.lag("through").over(window), self.empty())
        )

    def _struct(
        self, turns: str, chars: str, build_hash_sql: Callable[[int], str]
    ) -> Column:
        hashes = ", ".join(
            f"pmod({build_hash_sql(lane)}, {self.prime}L) AS hash{lane}"
            for lane in range(self.lanes)
        )
        return F.expr(
            f"struct(bigint({turns}) AS turns, bigint({chars}) AS chars, {hashes})"
        )

    def _moved(self, col: str, lane: int, shift: str) -> str:
        """Return SQL that multiplies a hash by the lane's base raised to `shift`, which may be negative.

        Small exponents use a lookup table in generated code. Larger ones use exponentiation by squaring, which
        Spark evaluates in interpreted mode.
        """
        base = random.Random(f"{self.seed}:{lane}").randrange(2, self.prime)
        power_table = [
            pow(base, exponent, self.prime)
            for exponent in range(-_POWER_TABLE_SIZE, _POWER_TABLE_SIZE)
        ]
        lookup = f"get(from_json('{power_table}', 'array<long>'), try_cast({shift} + {_POWER_TABLE_SIZE} AS int))"
        factor = f"if(getbit(abs({shift}), digit) = 0, 1, if({shift} < 0, {pow(base, -1, self.prime)}, {base}))"
        bits = f"sequence(length(bin(abs({shift}))) - 1, 0, -1)"
        fallback = f"aggregate({bits}, 1L, (raised, digit) -> raised * raised % {self.prime} * {factor} % {self.prime})"
        return f"({col}.hash{lane} * coalesce({lookup}, {fallback}) % {self.prime})"
