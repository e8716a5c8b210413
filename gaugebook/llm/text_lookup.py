"""Join full texts to a lookup table without shuffling texts that have no match."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gaugebook.operators.grouping import aggregate, once
from gaugebook.operators.skew import LookupTable
from gaugebook.scratch import checkpoint

# Each page is 2 kB, which caps the filter at 32 MB.
MAX_PAGES = 2**14
WORDS_PER_PAGE = 2**8
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilterLookup(LookupTable):
    """A ``LookupTable`` that broadcasts a Bloom filter of its keys when the table itself is too large to broadcast.

    Intended for joins with rows that are expensive to shuffle. Each key sets four bits in one 64-bit word of the
    filter, for a false positive rate below 1%. Beyond 16 million keys the filter stops growing and the rate rises to a
    sixth at 64 million and nearly 100% at 400 million. False positives only add shuffle cost: the result always equals
    that of a regular join.
    """

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives, without a shuffle."""
        return (
            super().join(rows, "semi")
            if self.is_small
            else self._sift(rows, passing=True)
        )

    def join(
        self, rows: DataFrame, how: str = "inner", sizes: DataFrame | None = None
    ) -> DataFrame:
        """Join as in ``LookupTable``. Left and anti joins rescan ``rows`` for the rows rejected by the filter."""
        if self.is_small:
            return super().join(rows, how)
        joined = super().join(self._sift(rows, passing=True), how, sizes)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(
            self._sift(rows, passing=False), allowMissingColumns=True
        )

    @cached_property
    def _n_words(self) -> int:
        required_pages = math.ceil(
            self.measured.n_rows / (_KEYS_PER_WORD * WORDS_PER_PAGE)
        )
        return WORDS_PER_PAGE * min(MAX_PAGES, max(1, required_pages))

    @cached_property
    def _pages(self) -> DataFrame:
        zero_masks = self.rows.sparkSession.range(self._n_words).selectExpr(
            "id AS _word", "0L AS _mask"
        )
        masks = self._with_probe(self.rows).select("_word", "_mask").union(zero_masks)
        words = aggregate(masks, ["_word"], bits="bit_or(_mask)")
        sorted_words_expr = "sort_array(collect_list(struct(_word, bits))).bits"
        return checkpoint(
            aggregate(
                words,
                [f"_word div {WORDS_PER_PAGE} AS _page"],
                _words=sorted_words_expr,
            )
        )

    def _with_probe(self, rows: DataFrame) -> DataFrame:
        """Add ``_word`` and ``_mask``. Each mask bit uses six bits of the key hash; the rest select the word."""
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        word_expr = (
            f"pmod(shiftright(_hash, {6 * _BITS_PER_KEY}), {self._n_words}) AS _word"
        )
        hashed = rows.selectExpr(
            "*", once(f"xxhash64({', '.join(self.keys)})", "_hash")
        )
        return hashed.selectExpr(
            "* EXCEPT (_hash)", word_expr, f"{' | '.join(bit_exprs)} AS _mask"
        )

    def _sift(self, rows: DataFrame, passing: bool) -> DataFrame:
        if any(
            rows.schema[key].dataType != self.rows.schema[key].dataType
            for key in self.keys
        ):
            raise ValueError(
                "The keys must have the same types on both sides, or equal keys would hash differently"
            )
        return (
            self._with_probe(rows)
            .join(broadcast(self._pages), expr(f"_word div {WORDS_PER_PAGE} = _page"))
            .where(
                f"(_words[int(_word % {WORDS_PER_PAGE})] & _mask) {'=' if passing else '!='} _mask"
            )
            .drop("_word", "_mask", "_page", "_words")
        )
