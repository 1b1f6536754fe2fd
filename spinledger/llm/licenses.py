"""Licence scans by sentence rules, with built-in functions only.

A text is cut into sentences, which are normalised so that case, punctuation, comment markers and
line wrapping do not matter. Known licence sentences are replaced by their identifiers, and rules
recognise licences in the sequence of these (German, Manabe and Inoue, "A Sentence-Matching Method
for Automatic License Identification of Source Code Files", 2010). Rules apply in order, and each
uses up the sentences that it matches, so a licence is not also reported as a shorter one within it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from spinledger.llm.corpus import text_or_empty
from spinledger.llm.license_rules import (
    FAMILIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)
from spinledger.toolkit.columns import with_computed

# A sentence that has a keyword but is not known. Rules may step over a few of these.
UNKNOWN = "unknown"
_MAX_CONSECUTIVE_UNKNOWN = 2
# A full stop that ends no abbreviation, or a line that holds nothing but comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)[\"')]?\s|\n[ \t\r#*/;-]*\n"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: str = KEYWORDS,
) -> DataFrame:
    """Each row's `(doc_id, licenses, family, sentence_ids)`, without a shuffle.

    `licenses` are sorted SPDX identifiers, and `family` is the most restrictive of their families.
    A text without a licence, also a null or empty one, has empty arrays and the family `none`.
    Every row is scanned on its own, whatever its id, and other columns are ignored.
    """
    identifiers = extract_sentence_ids(text_or_empty(), sentences, keywords)
    scanned = with_computed(docs.select("doc_id", "text"), "sentence_ids", identifiers)
    matched = with_computed(
        scanned, "licenses", match_rules(col("sentence_ids"), rules)
    )
    family = lit("none")
    for name in FAMILIES:
        members = lit([rule.license for rule in rules if rule.family == name])
        has_member = arrays_overlap("licenses", members.cast("ARRAY<STRING>"))
        family = when(has_member, name).otherwise(family)
    return matched.select("doc_id", "licenses", family.alias("family"), "sentence_ids")


def extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], keywords: str
) -> Column:
    """The identifiers of a text's legal sentences, in order.

    Clauses and headings often lack a full stop, so one sentence may yield several identifiers.
    """

    def is_legal(passage: Column) -> Column:
        return passage.rlike(f"(?i){keywords}")

    def normalized(sentence: Column) -> Column:
        words = regexp_replace(lower(sentence), "[^a-z0-9]+", " ")
        return trim(replace(words, lit("licenc"), lit("licens")))

    def identified(sentence: Column) -> Column:
        found = [
            struct(
                regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(identifier).alias("identifier"),
            )
            for identifier, pattern in sentences.items()
        ]
        known = sort_array(F.filter(array(*found), lambda one: one.at > 0)).identifier
        return transform(
            array(known), lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
        )[0]

    legal = transform(F.filter(split(text, _SENTENCE_END), is_legal), normalized)
    nothing = array().cast("ARRAY<STRING>")
    return when(is_legal(text), flatten(transform(legal, identified))).otherwise(
        nothing
    )


def match_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """The sorted, distinct licences that the rules find in an array of sentence identifiers."""
    gap = f"(?:<{UNKNOWN}>){{0,{_MAX_CONSECUTIVE_UNKNOWN}}}"
    rewrites = [
        struct(
            lit(gap.join(f"<{step}>" for step in rule.sentences.split())).alias(
                "sequence"
            ),
            lit(f"[{rule.license}]").alias("license"),
        )
        for rule in rules
    ]
    rewritten = aggregate(
        array(*rewrites),
        concat(lit("<"), array_join(identifiers, "><"), lit(">")),
        lambda sequence, rule: regexp_replace(sequence, rule.sequence, rule.license),
    )
    licenses = regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"))
    found = sort_array(array_distinct(licenses))
    return when(size(identifiers) > 0, found).otherwise(identifiers)
