"""Resolve utility name variants to a canonical company.

Fuzzy matching is deliberately avoided because the names of neighboring companies often differ by a single
letter or number. Every merge follows an explicit rule, which is recorded in the output.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.operators.components import COMPONENT, with_components
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize
from voltmart.operators.numbering import RowIds
from voltmart.operators.tally import aggregate_registrations

# Common abbreviations in utility names and their expansions.
ABBREVIATIONS = {
    "ADMIN": "ADMINISTRATION",
    "ASSN": "ASSOCIATION",
    "ASSOC": "ASSOCIATION",
    "AUTH": "AUTHORITY",
    "CNTY": "COUNTY",
    "COOP": "COOPERATIVE",
    "CTY": "COUNTY",
    "DEPT": "DEPARTMENT",
    "DIST": "DISTRICT",
    "ELEC": "ELECTRIC",
    "LT": "LIGHT",
    "MTN": "MOUNTAIN",
    "MUN": "MUNICIPAL",
    "MUNI": "MUNICIPAL",
    "PUB": "PUBLIC",
    "PUD": "PUBLIC UTILITY DISTRICT",
    "PWR": "POWER",
    "SVC": "SERVICE",
    "UTIL": "UTILITY",
    "VLY": "VALLEY",
    "WKS": "WORKS",
}
# Legal suffixes, stripped from the end of a name because they don't identify the company.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LTD",
)
# Accented uppercase letters and their ASCII equivalents.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_PLAIN = "AAAAAACEEEEIIIINOOOOOOUUUUY"
# Minimum word counts to match a base name before a remark, and to distinguish a remark from a branch name.
_MIN_NAME_WORDS, _MIN_REMARK_WORDS = 2, 5


def resolve_companies(
    df: DataFrame,
    short_names: DataFrame,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Map each `utility_name` in `df` to a company, using its most frequent spelling as the canonical name.

    `matched_by` is 'usual' for the canonical spelling, 'wording' for a variant in punctuation, accents,
    abbreviations or legal suffix, 'remark' for the name followed by a note, and 'short_name' for its
    listed display name. The distinct company columns form the deduplicated utility dimension.
    """
    short_name_lookup = short_names.select(
        "short_name",
        _normalize_name("utility_name", abbreviations).alias("wording"),
        _normalize_name("short_name", abbreviations).alias("short"),
    )
    names = aggregate_registrations(df, ["utility_name"]).withColumn(
        "wording", _normalize_name("utility_name", abbreviations)
    )
    linked_df = _link_names(materialize(names), short_name_lookup)

    # Prefer full names over aliases, then the most registrations, then names already in normalized form.
    sort_key = expr(
        "struct(rule IS NOT NULL, -registrations, utility_name <> wording, utility_name)"
    )
    canonical_name = min_by("utility_name", sort_key)
    measures = {
        "company_name": canonical_name,
        "company_label": coalesce(F.min("short_name"), canonical_name),
        "company_spellings": count("*"),
        "company_registrations": F.sum("registrations"),
    }
    companies = RowIds("company_key").in_order(
        linked_df.groupBy(COMPONENT).agg(*alias_columns(**measures)), ["company_name"]
    )
    matched_by = expr(
        "if(utility_name = company_name, 'usual', coalesce(rule, 'wording')) AS matched_by"
    )
    return lookup(linked_df, companies, [COMPONENT]).select(
        "utility_name", "registrations", matched_by, "company_key", *measures
    )


def _normalize_name(name_col: str, abbreviations: Mapping[str, str]) -> Column:
    """Uppercase a name, expand abbreviations, and strip accents, punctuation and legal suffixes.

    Names with no letters or digits are returned unchanged.
    """
    expansions = map_from_arrays(
        lit(list(abbreviations)), lit(list(abbreviations.values()))
    )
    cleaned = replace(
        translate(upper(name_col), _ACCENTED + ".'", _PLAIN), lit("&"), lit(" AND ")
    )
    unhyphenated = regexp_replace(cleaned, r"\bCO[- ]OP(?=ERATIVE\b|\b)", "COOP")
    words = regexp_extract_all(unhyphenated, lit(r"[\p{L}\p{N}]+"), 0)
    expanded_words = transform(
        words, lambda word: coalesce(try_element_at(expansions, word), word)
    )
    normalized = regexp_replace(
        array_join(expanded_words, " "), rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++\z", ""
    )
    return when(normalized != "", normalized).otherwise(col(name_col))


def _link_names(names: DataFrame, short_name_lookup: DataFrame) -> DataFrame:
    """Add each name's connected component (its company), its short name, and the `rule` that makes it an alias."""
    name_counts = names.groupBy("wording").agg(*sum_columns("registrations"))
    aliases = materialize(
        _find_base_names(name_counts).unionByName(
            _resolve_short_names(short_name_lookup)
        )
    )
    rules = aliases.groupBy("wording").agg(F.min("rule").alias("rule"))
    labels = short_name_lookup.groupBy("wording").agg(
        F.min("short_name").alias("short_name")
    )
    enriched_df = names.join(rules, "wording", "left").join(labels, "wording", "left")
    edges = name_counts.selectExpr("wording", "wording AS meaning").union(
        aliases.select("wording", "meaning")
    )
    return materialize(with_components(enriched_df, ["wording"], ["meaning"], edges))


def _find_base_names(name_counts: DataFrame) -> DataFrame:
    """Map each name with a trailing remark to the longest base name that has at least as many registrations."""
    max_prefix_words = size(split("wording", " ")) - _MIN_REMARK_WORDS
    prefixes = (
        name_counts.where(max_prefix_words >= _MIN_NAME_WORDS)
        .withColumn("kept", explode(sequence(lit(_MIN_NAME_WORDS), max_prefix_words)))
        .withColumn("meaning", expr("substring_index(wording, ' ', kept)"))
    )
    base_names = name_counts.selectExpr(
        "wording AS meaning", "registrations AS meaning_rows"
    )
    return (
        lookup(prefixes, base_names, ["meaning"])
        .where("meaning_rows >= registrations")
        .groupBy("wording")
        .agg(max_by("meaning", "kept").alias("meaning"), lit("remark").alias("rule"))
    )


def _resolve_short_names(short_name_lookup: DataFrame) -> DataFrame:
    """Map each unambiguous short name to its company's normalized name."""
    candidates = short_name_lookup.groupBy("short").agg(
        F.min("wording").alias("meaning"), F.max("wording").alias("last")
    )
    return candidates.where("meaning = last AND meaning <> short").selectExpr(
        "short AS wording", "meaning", "'short_name' AS rule"
    )
