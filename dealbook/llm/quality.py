"""Line-first cleaning: lines are judged one by one, failing lines are removed,
and a document that loses too much of its text is rejected."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Phrases of page furniture, matched in any letter case. Prose may mention one, so
# a line goes only if this share of its characters is in such phrases.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "all rights reserved", "click here", "cookie policy",
    "enable javascript", "log in to continue", "lorem ipsum", "privacy policy", "read more", "share this",
    "sign up for our newsletter", "sign up", "skip to content", "subscribe to our newsletter", "subscribe to",
    "terms of use",
)
BOILERPLATE_SHARE = 0.5
# These address a page's visitor: a short line that opens with one goes as a whole.
CALLS = ("accept all cookies", "accept cookies", "click here", "enable javascript", "log in to continue", "skip to content")
SHORT_LINE = 80
# Entries of a site's menu. One alone may be a heading; side by side they are a menu.
MENU = (
    "about", "about us", "account", "archive", "blog", "careers", "cart", "categories", "contact", "contact us",
    "faq", "help", "home", "jobs", "log in", "login", "menu", "my account", "news", "next", "previous", "products",
    "register", "search", "services", "shop", "sign in", "site map", "sitemap", "support",
)

MIN_WORDS = 50
MOST_REPEATED = 0.5
LEAST_KEPT = 0.5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of `width` words that occurs twice or more.

    Each window becomes one number, its hash above its position, so that one
    sort of plain numbers puts equal windows side by side. The position takes no
    more bits than the text needs; the hash has the rest. Where hashes agree the
    words themselves are compared, so that a very long text has no false repeats.
    """
    full = F.lit(width).cast("long")

    def windows(words: Column, low: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
            .bitwiseAND(-1 - low)
            .bitwiseOR(i.cast("long")),
        )

    def repeated(words: Column, sorted_windows: Column, low: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            place = lambda window, k: (window.bitwiseAND(low) + k).cast("int")
            equal = a.bitwiseOR(low) == b.bitwiseOR(low)
            for k in range(width):
                equal &= F.get(words, place(a, k)) == F.get(words, place(b, k))
            return F.coalesce(equal, F.lit(False))

        # Another window of the same hash may stand between two equal ones.
        near = lambda x, i: [same(x, F.get(sorted_windows, i + step)) for step in (-1, 1, -2, 2)]
        return F.filter(sorted_windows, lambda x, i: reduce(or_, near(x, i)))

    def covered(places: Column) -> Column:
        """Words in windows that start at these places, overlaps counted once."""
        own = F.transform(places, lambda x, i: F.least(full, F.coalesce(F.get(places, i + 1) - x, full)))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(words: Column, low: Column) -> Column:
        found = _let(F.sort_array(windows(words, low)), lambda w: repeated(words, w, low))
        return _let(F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low))), covered)

    def count_any(words: Column) -> Column:
        low = F.pow(F.lit(2), F.length(F.bin(F.size(words)))).cast("long") - 1
        return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(_let(low, lambda low: count(words, low)))

    return _let(words, count_any)


def _let(value: Column, body) -> Column:
    """body(value), with value evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _any_of(phrases: tuple[str, ...]) -> str:
    return "(?:" + "|".join(phrases) + ")"


def _is_menu_entry(line: Column) -> Column:
    return F.coalesce(line.rlike(rf"(?i)^\W*{_any_of(MENU)}\W*$"), F.lit(False))


def line_fails(line: Column) -> Column:
    """True for a line of navigation, symbols, shouting or boilerplate, and for a
    long line without any punctuation. Blank lines pass.

    Symbols count where three or more stand together behind a word, at least
    thrice in the line: amounts, shares, Markdown and code pass. A row of short
    parts between bars or arrows is navigation, unless it opens with a bar as the
    rows of tables do. Prose that mentions a phrase of boilerplate passes.
    """
    size = F.length(line)
    covered = lambda pattern: size - F.length(F.regexp_replace(line, pattern, ""))
    runs = r"(?<=[\p{L}\p{N}.,;:!?])[#*$%&|<>]{3,}(?=\s|$)"
    bars = r"\s[|>»•·]+(?=\s|$)"
    return (
        (line.rlike(f"(?:{runs}.*?){{3}}") & (covered(runs) * 20 > size))
        | (line.rlike(rf"^\s*[^|\s].*?(?:{bars}.*?){{3}}") & (covered(bars) * 12 > size))
        | line.rlike(rf"(?i)^\W*{_any_of(MENU)}(?:\s*[|>»•·,/]+\s*{_any_of(MENU)})+\W*$")
        | line.rlike(r"(?:\p{Lu}+\p{P}*!!\s*){3}")
        | (line.rlike(rf"(?i)^\W*{_any_of(CALLS)}\b") & (size <= SHORT_LINE))
        | (line.rlike("(?i)" + _any_of(BOILERPLATE)) & (covered("(?i)" + _any_of(BOILERPLATE)) >= BOILERPLATE_SHARE * size))
        | ((size > 200) & ~line.rlike(r"\p{P}"))
    )


def clean_lines(lines: Column) -> Column:
    """The lines that pass, without entries of a menu that stand side by side."""

    def beside_another(i: Column) -> Column:
        return _is_menu_entry(F.get(lines, i - 1)) | _is_menu_entry(F.get(lines, i + 1))

    return F.filter(lines, lambda line, i: ~line_fails(line) & ~(_is_menu_entry(line) & beside_another(i)))


def judge_documents(docs: DataFrame, least_kept: float = LEAST_KEPT) -> DataFrame:
    """docs with the columns below added; rows, repeats and other columns stay.

    docs: column text; null counts as empty. Columns added: n_words, word_chars,
    n_symbols, n_dup_lines (a line with a word that equals an earlier one),
    n_repeat_words, base_failed (too few words, or too many in repeated windows),
    clean_text (the lines that pass) and kept (false if base_failed, or if less
    than `least_kept` of the characters are left). Existing columns of these
    names are replaced. Empty texts are not kept.
    """
    own = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = docs.withColumn("_words", words_of(own)).withColumn("_lines", F.split(own, "\n", -1))
    split = split.withColumn("_good", clean_lines(F.col("_lines"))).withColumn(
        "_said", F.filter("_lines", has_word)
    )
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(own, "[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_said") - F.size(F.array_distinct("_said"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "clean_text": F.array_join("_good", "\n"),
        }
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("clean_text") >= least_kept * F.length(own))
    ).drop("_words", "_lines", "_good", "_said")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without their failing lines; n_chars follows.
    Other columns stay as they are, whatever their names."""
    judged = judge_documents(docs.select(F.struct("*").alias("doc"), "text"))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    row = F.struct(*[(new[c] if c in new else F.col("doc").getField(c)).alias(c) for c in docs.columns])
    # As a list of one row or none: a plain filter would be moved below the
    # judgement, which then runs twice.
    return judged.select(F.inline(F.when(F.col("kept"), F.array(row))))
