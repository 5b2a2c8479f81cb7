"""Column expressions for approximate string matching by bounded edit distance."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.corpus import let

# The band of 2 * MAX_EDITS + 1 diagonals must fit in a long, with room for a carry bit.
MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance, capped at `max_edits + 1`, or null if either string is null.

    Uses the banded bit-parallel algorithm of Hyyrö (2003) after skipping the common prefix. Each column of the
    band is encoded as bit vectors of its vertical deltas and advanced with a few bitwise operations per character.
    """
    distance_cap = F.lit(max_edits + 1)

    def compute_suffix_distance(prefix_length: Column) -> Column:
        # Keep one common leading character so that neither string is empty.
        suffixes = (
            F.split(F.substr(F.concat(F.lit(" "), text), prefix_length + 1), "")
            for text in (left, right)
        )
        return let(
            F.array(*suffixes),
            lambda pair: _banded_distance(pair[0], pair[1], max_edits),
        )

    length_diff = F.abs(F.length(left) - F.length(right))
    distance = let(_common_prefix_length(left, right), compute_suffix_distance)
    return F.when(length_diff > max_edits, distance_cap).when(
        length_diff <= max_edits, F.least(distance, distance_cap)
    )


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return hash keys for a partition-based join (Li, Deng, Wang and Feng, 2011): index keys, then probe keys.

    If a string is split into `max_edits + 1` segments, at least one appears unchanged in any match. The longer
    string probes for that segment at every possible match length. Some unchanged segment has no more edits than
    segments on either side of it, so only a few offsets need to be probed.
    """
    num_segments = max_edits + 1

    def get_boundary(length_diff: int, segment: int) -> Column:
        return ((length - length_diff).cast("long") * segment / num_segments).cast(
            "int"
        )

    # Spark locates a character by scanning from the start of the string, so slice each segment from a nearby suffix.
    suffix_starts = [
        F.greatest(get_boundary(max_edits, i) - i, F.lit(0))
        for i in range(num_segments)
    ]

    def build_key(
        suffixes: Column, length_diff: int, segment: int, shift: int
    ) -> Column:
        start = get_boundary(length_diff, segment)
        size = (
            get_boundary(length_diff, segment + 1) - start
            if segment < max_edits
            else None
        )
        substring = F.substr(
            suffixes[segment], start + shift + 1 - suffix_starts[segment], size
        )
        return F.xxhash64(length - length_diff, F.lit(segment), substring)

    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, segment, shift) not in index_specs
    ]
    all_suffixes = F.array(*(F.substr(text, start + 1) for start in suffix_starts))
    return let(
        all_suffixes,
        lambda arr: F.array(
            *(build_key(arr, *spec) for spec in index_specs + probe_specs)
        ),
    )


def choose_segment_boundaries(
    samples: Column, length: Column, max_edits: int
) -> Column:
    """Choose boundaries for strings of a given `length` that spread the mismatches in `samples` evenly over segments.

    Boundaries run from 0 to `length`. Any boundaries give full recall; these keep false positives low.
    """
    num_segments = max_edits + 1

    def find_mismatches(char_arrays: Column) -> Column:
        def compare_with_next(chars: Column, index: Column) -> Column:
            next_chars = F.get(char_arrays, (index + 1) % F.size(char_arrays))
            mismatches = F.zip_with(chars, next_chars, lambda a, b: a != b)
            return F.array_compact(
                F.transform(
                    mismatches, lambda is_mismatch, pos: F.when(is_mismatch, pos)
                )
            )

        return F.sort_array(F.flatten(F.transform(char_arrays, compare_with_next)))

    def compute_boundaries(positions: Column) -> Column:
        inner = (
            F.get(positions, (F.size(positions) * i / num_segments).cast("int"))
            for i in range(1, num_segments)
        )
        return F.array(
            F.lit(0), *(F.least(boundary, length) for boundary in inner), length
        )

    return let(
        let(F.transform(samples, lambda sample: F.split(sample, "")), find_mismatches),
        compute_boundaries,
    )


def segment_keys_at_boundaries(
    text: Column, boundaries: Column, max_edits: int
) -> Column:
    """Like `segment_keys`, but for matches of a single length split at `boundaries`. Unneeded probes are null."""
    length_diff = F.length(text) - boundaries[max_edits + 1]

    def build_key(segment: int, shift: int) -> Column:
        substring = F.substr(
            text,
            boundaries[segment] + shift + 1,
            boundaries[segment + 1] - boundaries[segment],
        )
        return F.when(
            F.abs(length_diff - shift) <= max_edits - segment,
            F.xxhash64(F.lit(segment), substring),
        )

    segments = range(max_edits + 1)
    probe_keys = [
        build_key(segment, shift)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if shift
    ]
    return F.array(*(build_key(segment, 0) for segment in segments), *probe_keys)


def bigram_parity_signature(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit, so an edit flips at most four."""

    def compute_signature(chars: Column) -> Column:
        def to_bit_mask(char: Column, pos: Column) -> Column:
            return F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(char, F.get(chars, pos + 1))
            )

        return F.aggregate(
            F.transform(chars, to_bit_mask),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseXOR(x),
        )

    return let(F.split(text, ""), compute_signature)


def projection_keys(text: Column, max_edits: int) -> Column:
    """Return hash keys such that two strings within `max_edits` share at least one, wherever the edits occur.

    The alphabet is split into `2 * max_edits + 1` buckets, and each key hashes the characters in one bucket.
    An edit affects at most two buckets. Unlike a segment key, each key draws on the whole string.
    """
    num_buckets = 2 * max_edits + 1

    def build_key(codes: Column, bucket: int) -> Column:
        return F.xxhash64(
            F.lit(bucket), F.filter(codes, lambda code: code % num_buckets == bucket)
        )

    char_codes = F.transform(F.split(text, ""), lambda char: F.ascii(char))
    return let(
        char_codes,
        lambda codes: F.array(
            *(build_key(codes, bucket) for bucket in range(num_buckets))
        ),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the longest common prefix by binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(acc: Column, exponent: Column) -> Column:
            candidate = F.least(acc + F.pow(F.lit(2), exponent), max_length).cast("int")
            return F.when(
                F.startswith(right, F.substr(left, F.lit(1), candidate)), candidate
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.floor(F.log2(max_length + 1)), F.lit(0)),
            F.lit(0),
            extend_prefix,
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the edit distance between two character arrays whose lengths differ by at most `max_edits`.

    A result above `max_edits` is not exact and only shows that the limit was exceeded. Bit vectors use the standard
    notation: `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal deltas, `d0` zero diagonal deltas.
    """
    width = 2 * max_edits + 1
    band_mask = 2**width - 1
    padding_mask = 2**max_edits - 1
    length_diff = F.size(left) - F.size(right)

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda acc, x: acc.bitwiseOR(x), masks)

    def bitwise_nor(*masks: Column) -> Column:
        return bitwise_or(*masks).bitwiseXOR(band_mask)

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(
            vp.cast("long").alias("rises"),
            vn.cast("long").alias("falls"),
            distance.alias("edits"),
        )

    def advance(state: Column, position: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        distance = state["edits"]

        def compute_d0(eq_mask: Column) -> Column:
            return bitwise_or(
                (eq_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), eq_mask, vn
            ).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = bitwise_or(vn, bitwise_nor(d0, vp))
            hn = vp.bitwiseAND(d0)
            shifted_d0 = F.shiftright(d0, 1)
            cost = 1 - F.getbit(d0, length_diff + max_edits)
            return build_state(
                bitwise_or(hn, bitwise_nor(shifted_d0, hp)),
                shifted_d0.bitwiseAND(hp),
                distance + cost,
            )

        matches = (
            F.get(left, position + (bit - max_edits)) == F.get(right, position)
            for bit in range(width)
        )
        eq_mask = bitwise_or(
            *(
                F.when(match, 2**bit).otherwise(0).cast("long")
                for bit, match in enumerate(matches)
            )
        )
        return F.when(distance > max_edits, state).otherwise(
            let(let(eq_mask, compute_d0), compute_next_state)
        )

    initial_state = build_state(
        F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(length_diff)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(right) - 1),
        initial_state,
        advance,
        lambda state: state["edits"],
    )
