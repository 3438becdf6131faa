"""Detects credentials in text and classifies them by how many owners share them. Uses built-in functions only.

A key from a tutorial appears across many repositories and owners, whereas a leaked key has a single owner.
Candidate hashes are therefore counted over the whole corpus, and each candidate gets a verdict:

- ``example``: found under many owners and in many repositories;
- ``placeholder``: not widely copied, but has low entropy or matches a placeholder pattern;
- ``live``: looks real and is found under exactly one owner;
- ``shared``: looks real and is found under a few owners.

Intermediate tables and results store only a candidate's SHA-256, never its plaintext value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.operators.joins import lookup_join, bloom_lookup_join
from milepost.operators.lineage import scratch_table


@dataclass(frozen=True)
class Detector:
    """A regex rule that matches the prefix ``lead`` followed by a ``value`` of at least ``min_length`` characters.

    Candidates from a ``base`` detector are reported regardless of verdict; others only if they look real.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 0
    base: bool = True

    @property
    def pattern(self) -> str:
        """The regular expression for the full match."""
        return self.lead + self.value


DETECTORS = (
    Detector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector("url", r"[^\s/@]++(?=@)", r"//[^\s:/@]++:", 8, base=False),
    # A long string of digits and mixed-case letters, the format of most vendor tokens.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]++",
        base=False,
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)
VERDICTS = ("live", "shared", "example", "placeholder")

_SPAN_FIELDS = ("start", "value_start", "end", "bytes")
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change.?me|placeholder|redacted|your|xxxx|12345678"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that identify a document's origin and the thresholds used to classify candidates."""

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def entropy_term(char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return -probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda acc, char: acc + entropy_term(char),
    )


def _extract_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per candidate and origin, with its position, ``digest`` and ``looks_real`` flag."""
    origin = F.struct(
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    )
    texts = docs.select(
        corpus.row_key().alias("row"),
        origin.alias("origin"),
        corpus.sanitized_text().alias("text"),
    )
    matched = texts.withColumns(
        {d.kind: F.regexp_extract_all("text", F.lit(d.pattern), 0) for d in DETECTORS}
    )

    def parse_matches(detector: Detector) -> Column:
        def parse_match(match: Column, gap: Column) -> Column:
            value = (
                F.regexp_replace(match, f"^{detector.lead}", "")
                if detector.lead
                else match
            )
            return F.struct(
                (F.length(gap) + F.length(match)).alias("step"),
                (F.octet_length(gap) + F.octet_length(match)).alias("step_bytes"),
                F.length(match).alias("length"),
                value.alias("value"),
            )

        # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
        matches = F.zip_with(
            detector.kind, F.split("text", detector.pattern), parse_match
        )
        return F.when(F.size(detector.kind) > 0, matches)

    running_window = Window.partitionBy("row", "origin", "detector").orderBy("number")
    looks_real = (_entropy(F.col("value")) >= ownership.min_entropy) & ~F.col(
        "value"
    ).rlike(_PLACEHOLDER_PATTERN)
    meets_min_length = (
        F.length("value") >= F.lit([d.min_length for d in DETECTORS])[F.col("detector")]
    )
    return (
        matched.select(
            "row",
            "origin",
            F.posexplode(F.array(*map(parse_matches, DETECTORS))).alias(
                "detector", "matches"
            ),
        )
        .select(
            "row",
            "origin",
            "detector",
            F.posexplode("matches").alias("number", "match"),
        )
        .select("row", "origin", "detector", "number", "match.*")
        .withColumn("digest", F.when(meets_min_length, F.sha2("value", 256)))
        .withColumn("looks_real", looks_real)
        .withColumns(
            {"value_length": F.length("value"), "value_bytes": F.octet_length("value")}
        )
        .drop("value")
        .distinct()
        .withColumns(
            {
                "end": F.sum("step").over(running_window),
                "end_byte": F.sum("step_bytes").over(running_window),
            }
        )
        .filter("digest IS NOT NULL")
        .withColumns(
            {
                "start": F.expr("end - length"),
                "value_start": F.expr("end - value_length"),
            }
        )
        .withColumn(
            "bytes", F.expr("struct(end_byte - value_bytes AS start, end_byte AS end)")
        )
        .select("row", "origin", "detector", *_SPAN_FIELDS, "digest", "looks_real")
    )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Find and classify secrets, with one row per reported span in each distinct document.

    Returns ``row`` (the document's ``corpus.row_key``), ``kind``, the ``start``, ``value_start`` and ``end`` of the
    match in code points, the value's UTF-8 byte span as ``bytes``, its ``digest``, its ``n_repositories`` and
    ``n_owners`` counts, and a ``verdict``. Matches are leftmost and don't overlap within a kind. A null owner or
    repository counts as one distinct value.
    """
    verdict = (
        F.when(
            (F.col("n_owners") >= ownership.example_owners)
            & (F.col("n_repositories") >= ownership.example_repositories),
            "example",
        )
        .when(~F.col("looks_real"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    kind = F.lit([detector.kind for detector in DETECTORS])[F.col("detector")]
    with corpus.in_steps(docs.sparkSession) as persist_result:
        candidates = scratch_table(_extract_candidates(docs, ownership))
        # Aggregate in stages to avoid skew: the origins of a widely copied example never all land in one task.
        origin_counts = (
            candidates.select("digest", "origin")
            .distinct()
            .groupBy("digest", "origin.owner")
            .count()
            .groupBy("digest")
            .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
        )
        return persist_result(
            lookup_join(
                candidates.drop("origin").distinct(), origin_counts, ["digest"], "inner"
            )
            .withColumns({"kind": kind, "verdict": verdict})
            .filter(
                F.col("kind").isin(*BASE_KINDS)
                | F.col("verdict").isin("live", "shared")
            )
            .select(
                "row",
                "kind",
                *_SPAN_FIELDS,
                "digest",
                "n_repositories",
                "n_owners",
                "verdict",
            )
        )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``findings`` from ``find_secrets``, sorted by start, then detector order.

    Null texts are treated as empty and have no findings; long texts are scanned in full. Rows with a null or duplicate
    id get the findings for their own text, and duplicate rows do not affect the counts.
    """
    order = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    ).alias("detector")
    finding = F.struct(
        "start",
        order,
        "value_start",
        "end",
        "kind",
        "verdict",
        "n_repositories",
        "n_owners",
        "digest",
    )
    findings = (
        find_secrets(docs, ownership)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    joined = lookup_join(docs.select(corpus.row_key().alias("row")), findings, ["row"])
    return joined.select(
        "row.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask sorted, disjoint UTF-8 byte spans ``(start, end, mask)`` in the text. Returns null if ``spans`` is null.

    Slices by byte offset because Spark rescans the text from the start to resolve each character offset.
    """

    def apply_masks(text_bytes: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
            return F.concat(
                F.substring(text_bytes, prev_end + 1, span.start - prev_end).cast(
                    "string"
                ),
                span.mask,
            )

        suffix = F.substr(text_bytes, F.element_at(spans, -1).end + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # Bind the bytes to a lambda argument, which unlike a binary column is not copied on every read.
    return F.when(
        spans.isNotNull(), F.transform(F.array(text.cast("binary")), apply_masks)[0]
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
    example_mask: str | None = "<EXAMPLE_KEY>",
) -> DataFrame:
    """Return all rows, replacing live and shared secrets with ``mask`` and other findings with ``example_mask``.

    With ``example_mask=None``, examples and placeholders are not redacted. Overlapping findings are merged, and
    ``mask`` takes precedence. An ``n_chars`` column, if present, is recomputed for redacted texts. Rows without
    findings, including those with null text, are unchanged.
    """
    findings = find_secrets(docs, ownership).withColumn(
        "real", F.col("verdict").isin("live", "shared")
    )
    to_redact = (findings.filter("real") if example_mask is None else findings).select(
        "row", "bytes.*", "real"
    )
    merged_mask = F.when(F.max("real"), mask).otherwise(example_mask).alias("mask")
    spans = scratch_table(corpus.merge_spans(to_redact, "row", merged_mask))

    keyed_docs = docs.select(
        corpus.row_key().alias("row"), F.struct("*").alias("document")
    )
    redacted_text = _mask_spans(
        F.make_valid_utf8(F.col("document.text").cast("string")), F.col("spans")
    )
    joined = bloom_lookup_join(keyed_docs, spans, ["row"]).select(
        "document", redacted_text.alias("redacted")
    )
    redacted_doc = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("redacted").isNull(), F.col("document")).otherwise(
        redacted_doc
    )
    return joined.select(document.alias("document")).select("document.*")
