"""Build text templates and sliding windows using only built-in Spark functions.

A text's *template* is its lowercased words, with each number, name and unit replaced by a typed
placeholder (*slot*). "Ann buys 3 kg" and "Omar buys 12 pounds" both give ``NAME buys NUMBER UNIT``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Units of length, weight, volume, time, speed, temperature and currency.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year
    years mph kph ° degree degrees celsius fahrenheit kelvin
    % percent $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
""".split()

# Words that often start a sentence or question. These are not treated as names when capitalised.
SENTENCE_STARTERS = """
    after all an and as at before but by calculate compute each every find for from given he her
    his how if in it its let my no of on our she so solve suppose that the their then there these
    they this to we what when where which while who why with you your
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\d++(?:[.,]\d++){0,6}|[%$€£¥°]"
_NUMBER, _NAME, _UNIT = range(3)


def with_template(texts_df: DataFrame) -> DataFrame:
    """Convert ``text`` to ``words`` (word hashes) and ``template`` (word hashes or slot types)."""

    def is_in_vocabulary(word_hash: Column, vocabulary: list[str]) -> Column:
        return word_hash.isin([xxhash64(lit(entry)) for entry in vocabulary])

    def to_template_entry(token: Column, word_hash: Column) -> Column:
        is_capitalised = ~F.ascii(token).between(ord("a"), ord("z")) & token.rlike(
            r"^\p{Lu}\p{Ll}"
        )
        return (
            when(is_in_vocabulary(word_hash, UNITS), _UNIT)
            .when(token < "A", _NUMBER)
            .when(
                is_capitalised & ~is_in_vocabulary(word_hash, SENTENCE_STARTERS), _NAME
            )
            .otherwise(word_hash)
        )

    return (
        texts_df.select(
            "owner", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens")
        )
        .withColumn("words", transform("tokens", lambda token: xxhash64(lower(token))))
        .select(
            "owner",
            "words",
            zip_with("tokens", "words", to_template_entry).alias("template"),
        )
    )


def is_slot(entry: Column) -> Column:
    return entry.between(_NUMBER, _UNIT)


def keyed_windows(templates_df: DataFrame, widths: Column) -> DataFrame:
    """Generate all sliding windows of the given widths, each with a hash ``key``.

    Every window has a ``verbatim`` row keyed by its words. If ``has_slots`` is true, it also has a
    second row keyed by its template.
    """
    last_start = size("template") - col("width") + 1
    positions_df = templates_df.withColumn("width", explode(widths)).withColumn(
        "at", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    array_cols = ("words", "template")
    windows_df = positions_df.withColumns(
        {column: F.slice(column, "at", "width") for column in array_cols}
    )
    hashed_df = windows_df.withColumns(
        {f"{column}_key": xxhash64(column) for column in array_cols}
    )
    words_key = col("words_key")
    template_key = col("template_key")
    has_slots = words_key != template_key
    keys = when(has_slots, array(words_key, template_key)).otherwise(array(words_key))
    return (
        hashed_df.withColumn("key", explode(keys))
        .withColumns({"verbatim": col("key") == words_key, "has_slots": has_slots})
        .drop("words_key", "template_key")
    )
