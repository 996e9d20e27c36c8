"""Detection of benchmark items in training documents, including copies with changed numbers, names or units.

Both sides are normalized to templates: "Alice runs 5 km" becomes ``<name> runs <number> <unit>``. Sliding windows of
template tokens are joined on their hash. Windows that match at the same offset form an alignment, which is accepted
if it fills the item's slots consistently: if the item uses Alice three times, the document must also use one name.

Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.joins import lookup_join
from edgeframe.support.scratch import ScratchTable, cleanup_scratch_tables

# A token is a word, a number with its separators, or a unit symbol.
_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°]"

# Spelled-out numbers.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Units of currency, length, mass, volume, time, ratio, angle and speed.
_UNITS = """$ € £ ¥ dollar dollars cent cents euro euros yen
    mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees mph kph""".split()

# Words that are capitalized at the start of a sentence and should not be treated as names.
_SENTENCE_STARTERS = """the an this that these those there it he she they we you his her their its our my your
    how what when where which who why if in on at of to for from with by as after before and but or so then
    each every all some no is are was were do does did can find calculate compute solve given suppose let""".split()


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window has ``window`` tokens, of which at least ``min_literals`` must not be slots. An alignment's consistency is
    the number of distinct item slot values divided by the number of distinct (item value, document value) pairs. The
    consistent alignments must cover ``min_coverage`` of the item's tokens, or ``enough_tokens`` of a long item.
    """

    window: int = 8
    min_literals: int = 3
    min_consistency: float = 0.75
    min_coverage: float = 0.7
    enough_tokens: int = 18


@cleanup_scratch_tables
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return ``n_matched`` tokens, ``coverage`` and ``reparameterised`` for each matching ``doc_id`` and ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores punctuation, whitespace, and conversion of a
    whole passage to lower or upper case. Texts are never truncated. Rows with a null id or text, and texts shorter
    than a window, never match. Duplicate rows count once, other columns are ignored, and the result is empty if
    either input is empty.
    """
    windows = _token_windows(
        docs.select("doc_id", "text").dropna(), "doc_id", config.window
    )
    doc_windows = windows.select(
        "doc_id", "key", F.col("position").alias("doc_position"), "words"
    )
    matches = lookup_join(
        doc_windows, ScratchTable(_item_windows(benchmark, config)), "key", skewed=True
    )

    def collect_distinct(arrays: Column | str) -> Column:
        return F.array_distinct(F.array_compact(F.flatten(F.collect_set(arrays))))

    def map_slots(func) -> Column:
        return F.zip_with(
            "slots",
            "words",
            lambda slot, word: F.when(slot.isNotNull(), func(slot, _hash_word(word))),
        )

    offset = F.col("doc_position") - F.col("position")
    alignments = matches.groupBy("doc_id", "item_id", "n_tokens", offset).agg(
        collect_distinct(
            F.sequence("position", F.col("position") + config.window - 1)
        ).alias("covered"),
        F.size(collect_distinct("slots")).alias("n_slots"),
        F.size(collect_distinct(map_slots(F.xxhash64))).alias("n_fillings"),
        F.bool_or(F.array_max(map_slots(lambda slot, value: slot != value))).alias(
            "changed"
        ),
    )
    consistent_alignments = alignments.filter(
        F.col("n_slots") >= config.min_consistency * F.col("n_fillings")
    )
    n_matched = F.size(collect_distinct("covered")).cast("long")
    leaks = consistent_alignments.groupBy("doc_id", "item_id").agg(
        n_matched.alias("n_matched"),
        (n_matched / F.max("n_tokens")).alias("coverage"),
        F.coalesce(F.bool_or("changed"), F.lit(False)).alias("reparameterised"),
    )
    return leaks.filter(
        (F.col("coverage") >= config.min_coverage)
        | (F.col("n_matched") >= config.enough_tokens)
    )


@cleanup_scratch_tables
def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each row of ``docs``.

    The best match has the highest coverage, with ties broken by the smallest ``item_id``. It is reported in
    ``item_id``, ``coverage`` and ``reparameterised``, which are null, 0 and false for a clean document.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), best_match.alias("best"))
    )
    return lookup_join(
        docs.select("doc_id"), ScratchTable(leaks_by_doc), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


@cleanup_scratch_tables
def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is reported by ``find_leaks``, preserving all columns."""
    contaminated_ids = ScratchTable(
        find_leaks(docs, benchmark, config).select("doc_id").distinct()
    )
    return lookup_join(docs, contaminated_ids, "doc_id", "left_anti")


def _template_token(word: Column, word_lower: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    is_name = (
        (word != word_lower)
        & word.rlike(r"^\p{Lu}\p{Ll}")
        & ~word_lower.isin(_SENTENCE_STARTERS)
    )
    return (
        F.when(starts_with_digit | word_lower.isin(_NUMBER_WORDS), "<number>")
        .when(word_lower.isin(_UNITS), "<unit>")
        .when(is_name, "<name>")
        .otherwise(word_lower)
    )


def _hash_word(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _token_windows(texts: DataFrame, id_column: str, window_size: int) -> DataFrame:
    """Return each sliding window's ``position``, ``template``, template hash (``key``) and original ``words``.

    Spark's generated code slices the two arrays only for rows that match in a broadcast join on the key.
    """
    tokenized_df = texts.select(
        id_column, F.regexp_extract_all("text", F.lit(_TOKEN), 0).alias("words")
    )
    template = F.zip_with(
        "words", F.transform("words", lambda word: F.lower(word)), _template_token
    )
    n_tokens = F.size("template")
    position = F.col("position")
    positions = F.when(
        n_tokens >= window_size, F.sequence(F.lit(0), n_tokens - window_size)
    )
    exploded_df = tokenized_df.withColumn("template", template).withColumn(
        "position", F.explode(positions)
    )
    return exploded_df.select(
        id_column,
        "position",
        n_tokens.alias("n_tokens"),
        F.xxhash64(
            *(F.get("template", position + i) for i in range(window_size))
        ).alias("key"),
        F.slice("template", position + 1, window_size).alias("template"),
        F.slice("words", position + 1, window_size).alias("words"),
    )


def _item_windows(benchmark: DataFrame, config: TemplateMatchConfig) -> DataFrame:
    """Return the benchmark items' windows with a ``slots`` array: the value hash for slots and null for literals.

    Each item is also indexed in lowercase, to match copies in which names can no longer be detected by capitalization.
    """
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    windows = _token_windows(
        benchmark.select("item_id", case_variants).dropna(), "item_id", config.window
    )
    slots = F.zip_with(
        "template",
        "words",
        lambda token, word: F.when(token.startswith("<"), _hash_word(word)),
    )
    slots_df = windows.select(
        "key", "item_id", "n_tokens", "position", slots.alias("slots")
    )
    return slots_df.filter(
        F.size(F.array_compact("slots")) <= config.window - config.min_literals
    ).distinct()
