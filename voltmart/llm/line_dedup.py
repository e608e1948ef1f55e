"""Line deduplication using an exact set-similarity join.

Each line is treated as a set of words. It is removed if its Jaccard similarity with any earlier line in the corpus,
retained or not, meets the threshold. The join follows Xiao et al. (2008): with words in a global order, rarest
first, similar lines must share a word in their prefixes, and their sizes and that word's positions bound their
overlap. The parity bitmaps of Sandes et al. (2017) tighten the bound. No filter produces false negatives.

Exact duplicates are collapsed before the join, and a line's search short-circuits once it has a match, so large
clusters of duplicates and near-duplicates aren't expanded into pairs.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    getbit,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from voltmart.functions.expressions import evaluate_once, alias_columns
from voltmart.functions.text import is_filled
from voltmart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    has_word,
    unpack_columns,
    normalize_whitespace,
    split_words,
)
from voltmart.llm.word_rarity import (
    is_rarer_than,
    fast_hash_map_capacity,
    with_rarity_tokens,
)
from voltmart.llm.workspace import Store, stored, workspace
from voltmart.operators.lookup import LookupTable
from voltmart.operators.skew_join import skew_join

# Hot-key threshold: if fewer lines than this share a word, they fit in a single task.
_CROWDED_WORD = 2**20
# Number of early lines to try per prefix word before comparing a line against all other candidates.
_INITIAL_CANDIDATES = 8
_POSTING_COLUMNS = ("set_id", "size", "reach", "low_bits", "high_bits")


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    rarity_bits: int = 20,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from every document (doc_id, text).

    Returns the `keep` columns plus the remaining text, n_lines (before removal) and removed_lines (zero-based
    line numbers). Lines are split on line feeds and ordered by doc_id and line number. Words are split on ASCII
    whitespace and compared without normalization. `rarity_bits` only affects performance; see `word_rarity`.

    Blank lines are always retained, and a null text stays null and has no lines. Documents with a null id sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated as
    one document and get the same result. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and up to 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    doc_key = struct(
        *alias_columns(
            unnamed=isnull("doc_id"), id=col("doc_id"), version=xxhash64("text")
        )
    )
    texts = documents.select(
        pack_columns(documents, keep), doc_key.alias("document"), "text"
    )

    spark = documents.sparkSession
    with workspace(spark, dictionaries=False) as store:
        with workspace(spark, dictionaries=False) as temp_store:
            lines = temp_store(_distinct_lines(texts))
            with fast_hash_map_capacity(spark, rarity_bits):
                sets = store(_build_signatures(lines, ratio, rarity_bits))
        candidates = store(
            _with_word_hashes(store(_find_candidate_sets(sets, ratio)), texts)
        )
        duplicates = candidates.join(
            _find_duplicate_sets(candidates, ratio, store), "set_id", "left_semi"
        )
        retained_lines = stored(_kept_line_numbers(sets, duplicates))
    return _remove_duplicate_lines(texts.join(retained_lines, "document", "left"))


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank line: a set_id, its first occurrence and hashes of its distinct words.

    Words whose hashes, or later tokens, collide remain separate elements, so collisions can only add candidates.
    """
    lines = texts.select(
        "document",
        posexplode(split(normalize_whitespace("text"), "\n")).alias("line_no", "line"),
    )
    keyed = lines.select(
        xxhash64("line").alias("sort_key"),
        "line",
        struct("document", "line_no").alias("place"),
    )
    first_occurrences = (
        keyed.groupBy("sort_key", "line")
        .agg(F.min("place").alias("place"))
        .where(is_filled("line"))
    )
    hashes = transform(
        array_except(split("line", " "), lit([""])), lambda word: F.hash(word)
    )
    return first_occurrences.select(
        "place", *alias_columns(set_id=monotonically_increasing_id(), hashes=hashes)
    )


def _build_signatures(lines: DataFrame, ratio: Fraction, rarity_bits: int) -> DataFrame:
    """Build the signature used to filter each set: its size, bitmap and prefix of rarest tokens."""
    with_bitmaps = _with_bitmap(with_rarity_tokens(lines, rarity_bits))
    min_overlap = expr(
        f"({ratio.numerator}L * size(tokens) + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    prefix = F.slice(
        sort_array("tokens"), 1, (size("tokens") - min_overlap + 1).cast("int")
    )
    return with_bitmaps.withColumns({"size": size("tokens"), "prefix": prefix}).drop(
        "tokens"
    )


def _with_bitmap(sets: DataFrame) -> DataFrame:
    """Add a 128-bit parity bitmap in which each token flips one bit.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference.
    The token's six lowest bits give the shift distance, and the seventh selects the low or high 64 bits.
    """

    def build_parity_bitmap(token_indicator: Callable[[Column], Column]) -> Column:
        def flip_bit(bits: Column, token: Column) -> Column:
            return bits.bitwiseXOR(
                call_function("shiftleft", token_indicator(token).cast("long"), token)
            )

        return aggregate("tokens", lit(0).cast("long"), flip_bit)

    combined_bits = build_parity_bitmap(lambda _: lit(1))
    high_bits = build_parity_bitmap(lambda token: getbit(token, lit(6)))
    with_bitmaps = sets.withColumns({"low_bits": combined_bits, "high_bits": high_bits})
    return with_bitmaps.withColumn(
        "low_bits", col("low_bits").bitwiseXOR(col("high_bits"))
    )


def _find_candidate_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return sets that pass all filters against at least one other set, along with the qualifying prefix tokens.

    The semi-join stops at a set's first match and doesn't generate pairs. It buffers all sets for a token in one
    task, so hot tokens bypass it and are handled by the later joins, which can split skewed keys.
    """
    # Maximum size of a matching set that can still reach the required overlap if this is the first shared token.
    max_size = expr(
        f"(size - pos) * {ratio.numerator + ratio.denominator}L div {ratio.numerator} - size"
    )
    postings = sets.select("*", posexplode("prefix").alias("pos", "token"))
    # Evaluate once up front so that both sides of the join have the same plan and reuse one shuffle.
    postings = postings.select(
        "set_id",
        "low_bits",
        "high_bits",
        "size",
        "token",
        evaluate_once(max_size).alias("reach"),
    )
    is_rare = is_rarer_than(col("token"), _CROWDED_WORD)
    rare_postings = postings.where(is_rare)
    join_condition = expr("own.token = other.token") & _may_be_similar(ratio)
    matched_postings = rare_postings.alias("own").join(
        rare_postings.alias("other"), join_condition, "left_semi"
    )
    by_set = matched_postings.unionByName(postings.where(~is_rare)).groupBy("set_id")
    return sets.drop("prefix").join(
        by_set.agg(collect_list(struct("token", "reach")).alias("leads")), "set_id"
    )


def _may_be_similar(ratio: Fraction) -> Column:
    """Combine the bitmap filter (the most selective) with the positional filter (the length filter at position 0)."""
    hamming_distance = "bit_count(own.low_bits ^ other.low_bits) + bit_count(own.high_bits ^ other.high_bits)"
    distance_factor = ratio.denominator + ratio.numerator
    size_factor = ratio.denominator - ratio.numerator
    return expr(
        f"{distance_factor}L * ({hamming_distance}) <= {size_factor}L * (own.size + other.size)"
        " AND other.size <= own.reach AND own.size <= other.reach AND own.set_id <> other.set_id"
    )


def _with_word_hashes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the distinct words of each candidate line as 64-bit hashes."""
    by_doc = candidates.groupBy("place.document").agg(
        collect_list(struct(*candidates.columns)).alias("suspects")
    )
    candidate_docs = (
        _prefilter_texts(texts, candidates)
        .join(by_doc, "document")
        .dropDuplicates(["document"])
    )
    with_lines = candidate_docs.withColumn("lines", evaluate_once(split("text", "\n")))

    def add_word_hashes(candidate: Column) -> Column:
        line = col("lines")[candidate["place"]["line_no"]]
        hashes = transform(split_words(line), lambda word: xxhash64(word))
        return candidate.withField("words", array_distinct(hashes))

    return with_lines.select(inline(transform("suspects", add_word_hashes)))


def _prefilter_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop texts with no candidates if the lookup fits in a broadcast. Otherwise the downstream join drops them."""
    versions = LookupTable.of(
        candidates.select("place.document.version").distinct(), ["version"]
    )
    texts = texts.select("document", "document.version", "text")
    return (
        versions.join_to(texts, "left_semi") if versions.fits_broadcast else texts
    ).drop("version")


def _find_duplicate_sets(
    candidates: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return the ids of sets that are near-duplicates of an earlier set."""
    postings = candidates.select("*", inline("leads")).select(
        "token", "place", *_POSTING_COLUMNS
    )
    bucket = pmod(xxhash64("place"), _INITIAL_CANDIDATES).alias("lot")
    earliest = postings.groupBy("token", bucket).agg(
        F.min(struct("place", *_POSTING_COLUMNS)).alias("posting")
    )
    first_pass_ids = store(
        _verify_candidates(
            postings, earliest.select("token", "posting.*"), candidates, ratio
        )
    )
    return first_pass_ids.unionByName(
        _verify_candidates(
            postings.join(first_pass_ids, "set_id", "left_anti"),
            postings,
            candidates,
            ratio,
        )
    )


def _verify_candidates(
    probes: DataFrame, postings: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the ids of probe sets whose Jaccard similarity with an earlier set in `postings` meets the threshold."""
    joined = skew_join(probes.alias("own"), postings.alias("other"), ["token"])
    filtered = joined.where(_may_be_similar(ratio) & expr("other.place < own.place"))
    pairs = filtered.selectExpr("own.set_id", "other.set_id AS other_set_id").distinct()
    words = candidates.select("set_id", "words")
    pair_words = skew_join(
        skew_join(pairs, words, ["set_id"]),
        words.toDF("other_set_id", "other"),
        ["other_set_id"],
    )
    is_similar = (
        f"{ratio.numerator + ratio.denominator}L * size(array_intersect(words, other))"
        f" >= {ratio.numerator}L * (size(words) + size(other))"
    )
    return pair_words.where(is_similar).select("set_id").distinct()


def _kept_line_numbers(sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each document's line numbers to retain: first occurrences with no earlier near-duplicate."""
    lines = sets.selectExpr("place.*", "false AS matched").union(
        duplicates.selectExpr("place.*", "true AS matched")
    )
    # A document's lines are spread across tasks, so map-side aggregation wouldn't reduce the shuffle.
    by_doc = lines.repartition("document").groupBy(
        col("document.version").alias("sort_key"), "document"
    )
    retained = array_except(
        collect_list("line_no"), collect_list(when(col("matched"), col("line_no")))
    )
    return by_doc.agg(retained.alias("kept")).drop("sort_key")


def _remove_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Remove non-blank lines whose line numbers aren't in the `kept` column."""
    lines = col("lines")
    line_numbers = transform(lines, lambda _, idx: idx)
    with_lines = texts.select(
        PASSTHROUGH_COLUMN, "kept", "text", split("text", "\n").alias("lines")
    )
    removed = F.filter(
        array_except(line_numbers, coalesce("kept", array())),
        lambda idx: has_word(lines[idx]),
    )
    annotated = with_lines.withColumn("removed_lines", coalesce(removed, array()))
    retained_lines = transform(
        array_except(line_numbers, "removed_lines"), lambda idx: lines[idx]
    )
    text = when(size("removed_lines") == 0, col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    n_lines = zeroifnull(array_size(lines)).cast("long")
    return unpack_columns(
        annotated, text=text, n_lines=n_lines, removed_lines="removed_lines"
    )
