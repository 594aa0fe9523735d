"""Detect licences with sentence-matching rules (German, Manabe and Inoue, 2010).

Each text is split into sentences. Licence-related sentences are normalised and mapped to known
sentence ids, and ordered rules are matched against the id sequence. Everything runs as a single
projection of built-in functions, without a shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import license_rules as known

UNKNOWN = "unknown"

# Sentence-ending punctuation followed by whitespace (except in "v. 2.0"), or a blank line.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r]*+\n"

_NAME = f"(?:{'|'.join(known.NAMES.values())})"
# A granted licence followed by another, as in "under mit or gpl 2". \G handles longer lists.
_CHOICE = (
    rf"((?:{known.GRANT}|\G(?!^)) {_NAME})(?: license)? (?:and or|and|or)(?= {_NAME}\b)"
)


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` (matches in rule order), ``license`` (the first) and ``license_sentences``.

    ``license_sentences`` lists the ids of the text's licence-related sentences in order, with
    ``unknown`` for unrecognised wording. If no rule matches, ``license`` is ``NOASSERTION`` when
    such sentences exist and ``NONE`` otherwise, including for null and empty texts. All rows are
    kept and scanned independently. Existing columns with these three names are overwritten.
    """
    sentences = F.col("license_sentences")
    default_license = F.when(F.size(sentences) > 0, "NOASSERTION").otherwise("NONE")
    return (
        docs.withColumn("license_sentences", sentence_ids(F.col("text").cast("string")))
        .withColumn("licenses", _matched_rules(sentences))
        .withColumn("license", F.coalesce(F.get("licenses", 0), default_license))
    )


def sentence_ids(text: Column) -> Column:
    """Return the ids of the licence-related sentences in ``text``, in order."""
    sentences = F.split(F.lower(text), _SENTENCE_END)
    candidates = F.filter(
        sentences, lambda sentence: _contains_any(sentence, known.LEGAL_WORDS)
    )
    ids = F.flatten(
        F.transform(F.transform(candidates, _parse_sentence), _identify_sentence)
    )
    return F.coalesce(ids, F.array())


def _contains_any(sentence: Column, keywords: tuple[str, ...]) -> Column:
    return reduce(or_, map(sentence.contains, keywords))


def _normalised(sentence: Column) -> Column:
    normalised = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in known.EQUIVALENTS.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.regexp_replace(normalised, _CHOICE, "$1 licensed under")


def _parse_sentence(sentence: Column) -> Column:
    is_suspect = _contains_any(sentence, known.SUSPECT_WORDS)
    return F.struct(
        _normalised(sentence).alias("words"), is_suspect.alias("is_suspect")
    )


def _identify_sentence(sentence: Column) -> Column:
    """Return a sentence's ids. Notices not separated by a full stop yield multiple ids."""
    patterns = [f"{known.GRANT} {_NAME}", *known.CLAUSES.values()]
    combined_pattern = rf"\b(?:{'|'.join(patterns)})\b"

    def lookup_id(match: Column) -> Column:
        id_patterns = known.SENTENCES.items()
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in id_patterns
            )
        )

    matches = F.regexp_extract_all(sentence.words, F.lit(combined_pattern), 0)
    return (
        F.when(sentence.words.rlike(combined_pattern), F.transform(matches, lookup_id))
        .when(sentence.is_suspect, F.array(F.lit(UNKNOWN)))
        .otherwise(F.array())
    )


def _matched_rules(ids: Column) -> Column:
    def make_state(remaining: Column, licenses: Column) -> Column:
        return F.struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(acc.rest, rule.sequence, F.lit("<>"))
        updated = make_state(remaining, F.array_union(acc.found, F.array(rule.license)))
        return F.when(acc.rest.contains(rule.sequence), updated).otherwise(acc)

    def apply_fallback(acc: Column) -> Column:
        name, sentences = known.FALLBACK_RULE
        use_fallback = (F.size(acc.found) == 0) & acc.rest.contains(
            _encode_sequence(sentences)
        )
        return F.when(use_fallback, F.array(F.lit(name))).otherwise(acc.found)

    rules = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.lit(_encode_sequence(sentences)).alias("sequence"),
            )
            for name, sentences in known.RULES
        )
    )
    empty_array = F.array().cast("array<string>")
    initial = make_state(
        F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")), empty_array
    )
    matched = F.aggregate(rules, initial, apply_rule, apply_fallback)
    return F.when(F.size(ids) > 0, matched).otherwise(empty_array)


def _encode_sequence(sentences: str) -> str:
    return "".join(f"<{name}>" for name in sentences.split())
