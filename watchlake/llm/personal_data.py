"""PII redaction for direct identifiers and the terms that could re-identify them.

Each distinct email address, IP address, card number and phone number is a protected entity.
Following Sánchez and Batet (2016), "C-sanitized", a term's *disclosure* is its pointwise mutual
information with an entity divided by the entity's information content, -log p(entity); 1 means
that the term fully identifies the entity. Probabilities are estimated over the whole corpus.

A term above the disclosure threshold is generalised to a prefix, e.g. `94107` to `941*`. If the
prefix also exceeds the threshold, or covers the whole term, the term is redacted.

Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_union,
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from watchlake.llm.columns import (
    unnest_columns,
    nest_columns,
    let,
    null_to_empty,
    text_digest,
)
from watchlake.llm.spans import (
    Detector,
    combine_sorted_spans,
    replace_spans,
    add_uncovered_spans,
    drop_matched_text,
)
from watchlake.operators.rows import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_null_safe,
)
from watchlake.sources.scratch import Workspace, materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHAR_CLASS = r"[\p{L}\p{N}]"
_TERM_PATTERN = _TERM_CHAR_CLASS + "++"
_MAILBOX_CHAR_CLASS = "[A-Za-z0-9._%+-]"
_GENERALISED_PREFIX_LENGTH = 3


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
        checksum = aggregate(luhn_values, lit(0), lambda acc, term: acc + term)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


# The lookbehinds only skip start positions that cannot match, which keeps every scan linear.
PII_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_MAILBOX_CHAR_CLASS})){_MAILBOX_CHAR_CLASS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(10, 15),
        needs="+",
    ),
)


def find_sensitive_terms(
    documents: DataFrame,
    text_col: str = "text",
    max_disclosure: float = 0.9,
    min_support: int = 2,
) -> DataFrame:
    """Return (term, disclosure, substitute) for each lower-cased term above `max_disclosure`.

    A term and an entity co-occur if they appear anywhere in the same document. A pair must occur in
    at least `min_support` distinct texts, since one text cannot distinguish a name from any other
    rare word. Duplicate rows count towards the probabilities, but only once towards support.

    A term is paired with an entity only if both meet `min_support` and their marginal counts allow
    it to exceed `max_disclosure`; this pruning is lossless. All counts use map-side aggregation, so
    frequent terms and entities are combined before the shuffle.
    """
    texts = documents.select(
        null_to_empty(text_col).alias("text"), text_digest(text_col).alias("digest")
    )
    doc_count = texts.count()

    def compute_disclosure(joint_count: Column) -> Column:
        information_content = log(lit(doc_count) / col("with_entity"))
        return try_divide(
            information_content + log(joint_count / col("with_form")),
            information_content,
        )

    with Workspace(documents.sparkSession) as workspace:
        mentions = workspace.save(_extract_entity_mentions(texts))
        mentions = workspace.save(
            _filter_frequent_entities(mentions, min_support, doc_count), mentions
        )
        # A form too frequent to disclose a text's most frequent entity cannot disclose the others.
        max_entity_counts = workspace.save(
            mentions.groupBy("digest", "copies").agg(
                F.max("with_entity").alias("with_entity")
            )
        )
        cooccurring_forms = workspace.save(
            texts.join(broadcast_if_small(max_entity_counts), "digest")
            .dropDuplicates(["digest"])
            .select(
                *max_entity_counts.columns,
                _extract_term_forms(col("text")).alias("forms"),
            )
        ).select(*max_entity_counts.columns, explode("forms").alias("form"))
        candidate_forms = workspace.save(
            cooccurring_forms.groupBy("form")
            .agg(F.sum("copies").alias("with_any"), count("*").alias("texts"))
            .filter(col("texts") >= min_support)
            .drop("texts")
        )
        form_counts = workspace.save(
            texts.select(explode(_extract_term_forms(col("text"))).alias("form"))
            .join(broadcast_if_small(candidate_forms), "form")
            .groupBy("form", "with_any")
            .agg(count("*").alias("with_form"))
        )
        sensitive_forms = workspace.save(
            cooccurring_forms.join(broadcast_if_small(form_counts), "form")
            .filter(compute_disclosure(col("with_entity")) > max_disclosure)
            .drop("copies", "with_entity")
            .join(broadcast_if_small(mentions), "digest")
            .filter(
                compute_disclosure(least("with_entity", "with_any")) > max_disclosure
            )
            .groupBy("entity", "with_entity", "form", "with_form")
            .agg(F.sum("copies").alias("both"), count("*").alias("texts"))
            .filter(col("texts") >= min_support)
            .groupBy("form")
            .agg(F.max(compute_disclosure(col("both"))).alias("disclosure"))
            .filter(col("disclosure") > max_disclosure)
        )
        return workspace.result(_with_substitutes(sensitive_forms))


def sanitise(
    documents: DataFrame, terms: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add `spans` and `sanitised`, the text with identifiers and sensitive `terms` replaced.

    A span's kind comes from `PII_DETECTORS`, or is `term`. Terms are replaced everywhere, even in
    documents that do not mention their entity, but get no separate span inside an identifier. Null
    or empty text has no spans and is unchanged. Identical texts produce identical results.
    """
    term_lookup = terms.select(xxhash64("term").alias("key"), "substitute")
    substitutes = materialize(
        documents.select(
            text_digest(text_col).alias("digest"), null_to_empty(text_col).alias("text")
        )
        .select("digest", explode(_extract_terms(col("text"))).alias("term"))
        .join(broadcast_if_small(term_lookup), xxhash64("term") == col("key"))
        .groupBy("digest")
        .agg(
            map_from_entries(collect_set(struct("term", "substitute"))).alias(
                "substitutes"
            )
        )
    )
    # Broadcast the substitution maps when they are small enough, to avoid shuffling the texts.
    if (
        substitutes.agg(F.sum(size("substitutes"))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        substitutes = broadcast(substitutes)

    def get_substitute(term: Column) -> Column:
        return try_element_at("substitutes", lower(term))

    text = col("row")[text_col]
    term_detector = Detector(
        "term", _TERM_PATTERN, lambda term: get_substitute(term).isNotNull()
    )
    term_spans = term_detector.find(
        when(col("substitutes").isNotNull(), text).otherwise("")
    )
    annotated = (
        nest_columns(documents, digest=text_digest(text_col))
        .join(substitutes, "digest", "left")
        .withColumn(
            "found",
            add_uncovered_spans(_find_pii_spans(null_to_empty(text)), term_spans),
        )
    )
    sanitised = replace_spans(
        text,
        col("found"),
        lambda span: when(
            span["kind"] == "term", get_substitute(span["match"])
        ).otherwise(concat(lit("["), upper(span["kind"]), lit("]"))),
    )
    return unnest_columns(
        annotated, spans=drop_matched_text(col("found")), sanitised=sanitised
    )


def _find_pii_spans(text: Column) -> Column:
    return combine_sorted_spans([detector.find(text) for detector in PII_DETECTORS])


def _extract_terms(text: Column) -> Column:
    terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0)
    return array_distinct(transform(terms, lambda term: lower(term)))


def _generalise_term(term: Column) -> Column:
    return concat(substring(term, 1, _GENERALISED_PREFIX_LENGTH), lit("*"))


def _extract_term_forms(text: Column) -> Column:
    """Return a text's terms and their generalised forms, deduplicated."""
    return let(
        _extract_terms(text),
        lambda terms: array_union(terms, transform(terms, _generalise_term)),
    )


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return (digest, entity, copies) for each entity in each distinct text."""

    def normalise_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        value = when(is_number, _extract_digits(span["match"])).otherwise(
            lower(span["match"])
        )
        return concat_ws(":", span["kind"], value)

    entities = array_distinct(transform(_find_pii_spans(col("text")), normalise_entity))
    return (
        texts.select("digest", explode(entities).alias("entity"))
        .groupBy("digest", "entity")
        .agg(count("*").alias("copies"))
    )


def _filter_frequent_entities(
    mentions: DataFrame, min_support: int, doc_count: int
) -> DataFrame:
    """Keep mentions of entities that occur in at least `min_support` distinct texts.

    Adds each entity's document frequency as `with_entity`. Entities in all `doc_count` documents
    carry no information and are dropped. Entities in exactly the same texts, as in two versions of
    a mailing list, have identical disclosure scores, so only one representative is kept.
    """
    text_set_hashes = [bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)]
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
            struct(*text_set_hashes).alias("fingerprint"),
        )
        .filter((col("texts") >= min_support) & (col("with_entity") < doc_count))
        .groupBy("fingerprint", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return join_null_safe(mentions, entities.drop("fingerprint"), ["entity"])


def _with_substitutes(sensitive_forms: DataFrame) -> DataFrame:
    terms = sensitive_forms.filter(~col("form").endswith("*")).withColumnRenamed(
        "form", "term"
    )
    generalised = _generalise_term(col("term"))
    can_generalise = col("form").isNull() & (
        length("term") > _GENERALISED_PREFIX_LENGTH
    )
    return terms.join(
        sensitive_forms.select("form"), generalised == col("form"), "left"
    ).select(
        "term",
        "disclosure",
        when(can_generalise, generalised)
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("substitute"),
    )
