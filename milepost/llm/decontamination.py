"""Finds benchmark items in documents, also with other numbers, names and units. Uses built-in functions only.

Texts become templates: lower-cased words without punctuation, in which numbers, names and units are typed slots.
Windows of the templates are hash-joined. The windows that an item and a document share at the same distance form
an alignment, whose slots must be consistent: one value of the item stands for one value of the document all
along, and different names stay different. Windows whose values are the item's own count in any case.

A token is one 64-bit code: the hash of its lower-cased text, with its type in the two lowest bits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.operators.joins import lookup_join, maybe_matching
from milepost.operators.lineage import scratch_table

_WORD, _NUMBER, _NAME, _UNIT = range(4)

# A word, a number with its separators, or one sign that is a unit or belongs to a script without spaces.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9fff]]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}\u3040-\u9fff]"
)

# English words for numbers and units, and capitalised words that open a sentence without naming anybody.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion""".split()
_UNIT_SYMBOLS = (
    "% ° $ € £ ¥ mm cm km mg kg lb lbs oz ml mph percent feet foot inch inches".split()
)
_UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
    ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro degree""".split()
_SENTENCE_STARTERS = """a after all an and as at before but by during each every find for from he her his how if in is it of on
    she so that the their then there these they this to we what when where which while who why with you""".split()

# A window with fewer plain words, such as a row of figures, says nothing as a template and is matched by value.
_MIN_PLAIN_WORDS = 3


def _token_type(code: Column) -> Column:
    return code.bitwiseAND(3)


def _encode_token(token: Column, word: Column) -> Column:
    kind = (
        F.when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS),
            _NUMBER,
        )
        .when(
            word.isin(
                *_UNIT_SYMBOLS, *_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS)
            ),
            _UNIT,
        )
        .when(
            (token != word)
            & (token != F.upper(token))
            & ~word.isin(_SENTENCE_STARTERS),
            _NAME,
        )
        .otherwise(_WORD)
    )
    return F.shiftleft(F.xxhash64(word), 2).bitwiseOR(kind)


def _with_token_codes(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the ``codes`` of its tokens. The first word of a name stands for all of it."""

    def opens_token(code: Column, position: Column) -> Column:
        return (_token_type(code) != _NAME) | ~_token_type(
            F.get("each", position - 1)
        ).eqNullSafe(_NAME)

    tokens = rows.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    )
    coded = tokens.withColumn(
        "each", F.zip_with("tokens", F.transform("tokens", F.lower), _encode_token)
    )
    return coded.withColumn("codes", F.filter("each", opens_token)).drop(
        "text", "tokens", "each"
    )


def _explode_windows(rows: DataFrame, widths: Column) -> DataFrame:
    """Replace ``codes`` by a row for each window of each width: ``width``, ``position``, ``key`` and ``window``.

    Windows are array slices and not a column per token, whose generated code is too long for the JIT compiler.
    """
    templates = F.transform(
        "codes",
        lambda code: F.when(_token_type(code) == _WORD, code).otherwise(
            _token_type(code)
        ),
    )
    last = F.size("codes") - F.col("width") + 1
    is_telling = (
        F.size(reduce(F.array_remove, (_NUMBER, _NAME, _UNIT), F.col("template")))
        >= _MIN_PLAIN_WORDS
    )
    window = F.slice("codes", "position", "width")
    return (
        rows.withColumn("templates", templates)
        .withColumn("width", F.explode(widths))
        .withColumn("position", F.explode(F.when(last > 0, F.sequence(F.lit(1), last))))
        .withColumn("template", F.slice("templates", "position", "width"))
        .withColumns(
            {
                "key": F.xxhash64(
                    F.when(is_telling, F.col("template")).otherwise(window)
                ),
                "window": window,
            }
        )
        .drop("codes", "templates", "template")
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each item as written, and once more without names, as it reads in a copy that is all in one case."""
    text = corpus.sanitized_text()
    spellings = F.explode(F.array(text, F.lower(text))).alias("text")
    coded = _with_token_codes(
        benchmark.select("item_id", F.xxhash64(text).alias("item"), spellings)
    )
    return coded.distinct().withColumn("n_tokens", F.size("codes"))


def _is_consistent_mapping(slots: Column) -> Column:
    """Tell whether distinct pairs ``(expected, found)`` map each value to one other, and no two names to one."""
    names = F.filter(slots, lambda slot: _token_type(slot.expected) == _NAME)
    is_function = F.size(F.array_distinct(slots.expected)) == F.size(slots)
    return is_function & (F.size(F.array_distinct(names.found)) == F.size(names))


def _collect_distinct_elements(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.3,
    min_item_tokens: int = 5,
) -> DataFrame:
    """One row per distinct document and item ``(item_id, text)`` of the benchmark that has leaked into it.

    An item has leaked if shared windows of ``width`` tokens cover all of it, or both ``min_tokens`` tokens and a
    share ``min_coverage``. A shorter item is one window; below ``min_item_tokens`` it is too common to be a leak.
    Returns ``row`` (the document's ``corpus.row_key``), ``item_id``, ``coverage``, and ``reparameterised`` if a
    slot has another value than in the item.
    """
    with corpus.in_steps(docs.sparkSession) as keep:
        items = scratch_table(_prepare_benchmark_items(benchmark)).filter(
            F.col("n_tokens") >= max(min_item_tokens, 1)
        )
        own_width = F.least("n_tokens", F.lit(width))
        widths = sorted(
            row[0] for row in items.select(own_width).distinct().collect()
        ) or [width]
        expected = scratch_table(
            _explode_windows(items, F.array(own_width))
            .withColumnsRenamed({"position": "item_position", "window": "expected"})
            .distinct()
        )

        coded = _with_token_codes(
            docs.select(
                corpus.row_key().alias("row"), corpus.sanitized_text().alias("text")
            )
        )
        found = (
            _explode_windows(coded, F.lit(widths))
            .drop("width")
            .withColumnRenamed("window", "found")
        )
        pairs = F.arrays_zip("expected", "found")
        shared = lookup_join(
            maybe_matching(found, expected, ["key"]), expected, ["key"], "inner"
        ).withColumns(
            {
                "covered": F.sequence(
                    "item_position", F.col("item_position") + F.col("width") - 1
                ),
                "slots": F.filter(
                    pairs, lambda pair: _token_type(pair.expected) != _WORD
                ),
            }
        )

        def unchanged(slots: str) -> Column:
            return F.forall(slots, lambda slot: slot.expected == slot.found)

        pairing = ["row", "item_id", "item", "n_tokens"]
        alignments = shared.groupBy(
            *pairing, F.col("position") - F.col("item_position")
        ).agg(
            _collect_distinct_elements(F.col("covered")).alias("covered"),
            _collect_distinct_elements(
                F.when(unchanged("slots"), F.col("covered"))
            ).alias("verbatim"),
            _collect_distinct_elements(F.col("slots")).alias("slots"),
        )
        consistent = _is_consistent_mapping(F.col("slots"))
        needed = F.least(
            "n_tokens", F.greatest(F.lit(min_tokens), F.col("n_tokens") * min_coverage)
        )
        return keep(
            alignments.groupBy(*pairing)
            .agg(
                F.size(
                    _collect_distinct_elements(
                        F.when(consistent, F.col("covered")).otherwise(
                            F.col("verbatim")
                        )
                    )
                ).alias("n_covered"),
                F.max(consistent & ~unchanged("slots")).alias("reparameterised"),
            )
            .filter(F.col("n_covered") >= needed)
            .groupBy("row", "item_id")
            .agg(
                F.expr("max(n_covered / n_tokens) AS coverage"),
                F.max("reparameterised").alias("reparameterised"),
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """A row per row: ``doc_id``, ``contaminated``, the leaked ``item_ids``, their best ``coverage``, and whether
    one is ``reparameterised``. Takes the thresholds of ``find_leaks``.

    Null and empty texts are clean, as is everything if the benchmark is empty, and long texts are searched whole.
    Rows with a null or repeated id are judged by their own text. Items without text never leak, repeated items
    count once, and one without an id flags documents without being listed.
    """
    leaks = (
        find_contamination(docs, benchmark, **thresholds)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in ("coverage", "reparameterised")),
        )
    )
    return lookup_join(
        docs.select(corpus.row_key().alias("row")), leaks, ["row"]
    ).select(
        "row.doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """The rows, with all their columns, that ``flag_leaks`` finds clean."""
    return corpus.exclude_by_keys(
        docs,
        corpus.row_key(),
        find_contamination(docs, benchmark, **thresholds).select("row"),
    )
