"""Personal data in texts: fixed kinds by pattern, and terms that give protected people away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.  Names
beside them can reveal as much.  Over the whole corpus, the share of a term's occurrences that
stand beside one protected value estimates how well the term predicts it; in bits, relative to
what naming the value itself would tell, this is the term's disclosure.  Terms that disclose
too much are found wherever they stand, and ``sanitised`` replaces all findings by their kind.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.session import run_folder

KINDS = ("email", "ip", "card", "phone")
#: Characters before and after a finding in which terms stand beside it.
BESIDE = 48
#: A term discloses a value if it tells at least this share of the bits that the value itself tells ...
DISCLOSURE = 0.9
#: ... where so many more occurrences elsewhere are assumed, as few sightings prove little.
ELSEWHERE = 0.5
#: Findings that are placed together, so that the work in a text doesn't grow with their square.
BLOCK = 128

# The possessive quantifiers and the look-behinds keep matching linear on long runs; they
# don't change what is found.  \G lets a match start right where the last one ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"(?<!\p{L})\p{Lu}\p{Ll}++(?!\p{L})"
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array that isn't empty, cut into arrays of BLOCK items."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))


def _before(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number, all earlier ones joined, starting from 0; ``numbers`` isn't empty.

    Each step copies what it has so far, so blocks are joined first, and then what lies before each.
    """
    def run(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0)), lambda so_far, x: F.concat(so_far, F.array(join(F.element_at(so_far, -1), x))))

    def shifted(parts: Column) -> Column:
        offsets = F.slice(run(F.transform(parts, lambda p: F.element_at(p, -1))), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, offsets, lambda p, o: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), lambda x: join(o, x))))

    return _let(F.transform(_blocks(numbers), run), shifted)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, as (kind, start, end, value); places count code points from 0."""
    def spans(m: Column) -> Column:
        widths = F.zip_with(F.slice(m["between"], F.lit(1), F.size(m["found"])), m["found"], lambda gap, value: F.length(gap) + F.length(value))
        ends = _let(widths, lambda w: F.zip_with(_before(w, lambda x, y: x + y), w, lambda x, y: x + y))
        placed = F.zip_with(m["found"], ends, lambda value, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
        return F.when(F.size(m["found"]) > 0, placed.cast(_SPAN)).otherwise(F.array().cast(_SPAN))

    return _let(F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum of payment cards: from the right, every second one counts double."""
    def worth(digit: Column, place: Column) -> Column:
        double = digit.cast("int") * (1 + place % 2)
        return double - F.when(double > 9, 9).otherwise(0)

    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: F.substring(F.reverse(digits), k, F.lit(1)))
    return F.aggregate(F.transform(each, worth), F.lit(0), lambda s, x: s + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def pattern_findings(text: Column) -> dict[str, Column]:
    """For each of KINDS the valid findings in a text; a match that isn't valid is dropped as a whole."""
    none = F.array().cast(_SPAN)
    hints = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.rlike(r"\+[0-9]")}

    def valid(kind: str) -> Column:
        return F.filter(matches(text, F.lit(_PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))

    return {kind: F.when(hints[kind], valid(kind)).otherwise(none) for kind in KINDS}


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every row with ``findings``: an array of (kind, start, end, value) by kind, then start.

    The kinds are those of KINDS, then ``term`` for every occurrence of a capitalised word that
    discloses a finding it stands beside somewhere.  Copies of a text count once.  Null text
    counts as empty; repeated rows are searched each; columns other than doc_id and text are
    kept as they are; an empty table gives an empty result.

    What is kept between the steps are findings and terms, never the texts; they are moved only
    if the caller uses them.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "personal-data")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.withColumn("text", F.coalesce("text", F.lit("")))
    row, copy = F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("copy")

    def beside(text: Column, start: Column, end: Column) -> Column:
        """Whole terms within reach of a finding."""
        first = F.greatest(F.lit(0), start - BESIDE)
        before = F.substring(text, first + 1, start - first)
        after = F.substring(text, end + 1, F.lit(BESIDE))
        # A word that the reach cuts isn't a term.
        before = F.when(F.substring(text, first, F.lit(1)).rlike(r"\p{L}") & (first > 0), F.regexp_replace(before, r"\A\p{L}++", "")).otherwise(before)
        after = F.when(F.substring(text, end + BESIDE + 1, F.lit(1)).rlike(r"\p{L}"), F.regexp_replace(after, r"\p{L}+\z", "")).otherwise(after)
        return F.concat(*(F.regexp_extract_all(side, F.lit(_TERM), F.lit(0)) for side in (before, after)))

    def entities(block: Column) -> Column:
        """The values of some findings with the terms beside them, looked up in the stretch of text around these findings."""
        first = F.greatest(F.lit(0), F.array_min(F.transform(block, lambda s: s["start"])) - BESIDE - 1)
        around = F.struct(first.alias("at"), F.substring(F.col("text"), first + 1, F.array_max(F.transform(block, lambda s: s["end"])) + BESIDE + 1 - first).alias("text"))
        return _let(around, lambda a: F.transform(block, lambda s: F.struct(
            F.lower(s["value"]).alias("entity"), F.array_distinct(beside(a["text"], s["start"] - a["at"], s["end"] - a["at"])).alias("near"))))

    found = (texts.select("text", row, copy, *(c.alias(k) for k, c in pattern_findings(F.col("text")).items()))
             .withColumn("findings", F.concat(*KINDS)).drop(*KINDS))
    values = F.when(F.size("findings") > 0, F.flatten(F.transform(_blocks(F.col("findings")), entities)))
    terms = F.regexp_extract_all(sanitised(F.col("text"), F.col("findings")), F.lit(_TERM), F.lit(0))
    places = matches(_hidden(F.col("text"), F.col("findings")), F.lit(_TERM), "term")
    found = stored(found.select("row", "copy", "findings", values.alias("values"), terms.alias("terms"), places.alias("places")), "found")
    values = stored(found.where(F.size("findings") > 0).select("copy", "values").dropDuplicates(["copy"])
                    .select(F.explode("values").alias("v")).select("v.*"), "values")
    everywhere = found.where(F.size("terms") > 0).select("copy", "terms").dropDuplicates(["copy"]).select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    pairs = values.select("entity", F.explode("near").alias("term")).groupBy("term", "entity").agg(F.count("*").alias("together"))
    mentions = values.groupBy("entity").agg(F.count("*").alias("mentions"))
    rarity = F.log2(F.lit(float(values.count() + 1)) / F.col("mentions"))
    share = F.least(F.col("together"), F.col("n")) / (F.col("n") + ELSEWHERE)
    told = stored(pairs.join(mentions, "entity").join(everywhere, "term").where(1 + F.log2(share) / rarity >= disclosure).select("term").distinct(), "told")
    apart = (found.select("row", F.explode("places").alias("place")).withColumn("term", F.col("place.value")).join(told, "term")
             .groupBy("row").agg(F.array_sort(F.collect_set("place")).alias("apart")))
    # Few rows have findings or such terms, so their size is known before the documents are joined.
    none = F.array().cast(_SPAN)
    marked = stored(found.select("row", "findings").dropDuplicates(["row"]).join(apart, "row", "left")
                    .where((F.size("findings") > 0) | F.col("apart").isNotNull())
                    .select(F.col("row").alias("_row"), F.concat("findings", F.coalesce("apart", none)).alias("_found")), "marked")
    return (texts.withColumn("_row", row).join(marked, "_row", "left")
            .withColumn("findings", F.coalesce("_found", none)).select(*(c for c in documents.columns if c != "findings"), "findings"))


def written(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(text: Column, findings: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of each finding in its place, by start; ``at`` tells it where earlier findings end."""
    by_place = F.array_sort(F.transform(findings, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("down"), s["kind"].alias("kind"), s["value"].alias("value"))))

    def pieces(block: Column) -> Column:
        first = block[0]["at"]
        stretch = F.struct(first.alias("at"), F.substring(text, first + 1, F.greatest(F.lit(0), F.element_at(block, -1)["start"] - first)).alias("text"))
        return _let(stretch, lambda a: F.array_join(F.transform(block, lambda s: F.concat(
            F.substring(a["text"], s["at"] - a["at"] + 1, F.greatest(F.lit(0), s["start"] - s["at"])), new(s))), ""))

    def done(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: -s["down"])
        placed = F.zip_with(spans, _let(ends, lambda e: _before(e, F.greatest)), lambda s, at: F.struct(
            at.alias("at"), s["start"].alias("start"), (-s["down"]).alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
        return F.concat(_let(placed, lambda p: F.array_join(F.transform(_blocks(p), pieces), "")), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(findings) > 0, _let(by_place, done)).otherwise(text)


def sanitised(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by its kind in angle brackets; findings that overlap become one."""
    return _replaced(text, findings, lambda s: F.when(s["start"] >= s["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(""))


def _hidden(text: Column, findings: Column) -> Column:
    """``text`` with the findings blanked: no term is left in them, and all places and word boundaries stay."""
    def blank(s: Column) -> Column:
        letters = F.regexp_replace(s["value"], r"\p{L}", "\u00aa")
        return F.right(F.regexp_replace(letters, "[^\u00aa]", " "), s["end"] - F.greatest(s["at"], s["start"]))

    return _replaced(text, findings, blank)
