"""Line-first quality rules: remove the lines that fail, then reject texts that lose too much.

A line fails as marks when symbols or exclamation marks stand beside its words, as navigation
when it is a row of short links or one of several short lines in a row that end no sentence, as
boilerplate when a notice on cookies, scripts, rights or licences takes up much of it, as
shouting when most of its letters are capitals, and as noise when it repeats its own words or an
earlier line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import WHITE_SPACE, bound, documents, words

#: Words of a window that counts as repeated text.
WINDOW = 8

#: A text is too short below so many words, and too repetitive above this share of repeated ones.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Share of a text's characters that failing lines may take before the text is rejected.
MOST_LOST = 0.5

#: Phrases of notices that say nothing about a page's subject, in English, German, French and Spanish.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "enable javascript",
    "licensed under",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of use",
    "this work is licensed",
    "alle rechte vorbehalten",
    "cookies akzeptieren",
    "datenschutzerklärung",
    "javascript aktivieren",
    "newsletter abonnieren",
    "nutzungsbedingungen",
    "accepter les cookies",
    "activer javascript",
    "conditions d['’]utilisation",
    "politique de confidentialité",
    "tous droits réservés",
    "abonnez-vous à notre newsletter",
    "aceptar (las )?cookies",
    "activar javascript",
    "política de privacidad",
    "suscríbete a nuestr[ao]",
    "términos de uso",
    "todos los derechos reservados",
)

#: Share of a line's characters from which such phrases make it a notice; prose only mentions them.
LEAST_NOTICE = 1 / 3

#: Links of a row, and lines in a row, that make a menu.
LEAST_LINKS = 3
LEAST_MENU_LINES = 5

#: What stands between the links of a row: a mark, a dash between spaces, a tab or several spaces.
BETWEEN_LINKS = r"\s*[|/·•∙>»›→⟩]+\s*|\s+[-–—]\s+|\t\s*|\s{2,}"

#: A link's name: up to three words that end no sentence or clause.
_LINK = r"(?:[^\s]++[ \t\r\f\x0B]++){0,2}[^\s]*[^\s.!?…:;,。！？：；，、]"
_SHORT = r"(?=[^\n]{1,40}(?:\n|\z))"
_MENU = rf"(?m)^(?:{_SHORT}[ \t\r\f\x0B]*+{_LINK}[ \t\r\f\x0B]*+(?:\n|\z)){{{LEAST_MENU_LINES},}}+"


def lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of so many words that occur twice or more."""
    starts = F.size(tokens) - (window - 1)
    hashes = F.when(starts >= 2, F.transform(F.sequence(F.lit(1), starts), lambda i: F.xxhash64(F.slice(tokens, i, window))))

    def is_repeated(ordered: Column):
        return lambda x, k: F.get(ordered, k - 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, k + 1)["h"].eqNullSafe(x["h"])

    def covered(positions: Column) -> Column:
        steps = F.zip_with(positions, F.slice(positions, 2, F.size(positions)), lambda a, b: F.least(F.lit(window), b - a))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bound(ordered, lambda o: F.filter(o, is_repeated(o)))
        positions = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), bound(positions, covered))

    return F.coalesce(bound(hashes, count), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class a text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def without_menus(text: Column) -> Column:
    """The text without runs of short lines that end no sentence; lines without a word do not end a run."""
    return F.regexp_replace(F.array_join(lines(text), "\n"), _MENU, "")


def is_link_row(line: Column) -> Column:
    """Whether a line is a row of short links between any usual separators."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    links = F.filter(F.split(trimmed, BETWEEN_LINKS), lambda link: link != "")
    return ~F.right(trimmed, F.lit(1)).isin(".", ",", "!", "?") & bound(links, lambda found: (F.size(found) >= LEAST_LINKS) & F.forall(found, lambda link: link.rlike(rf"^{_SHORT}{_LINK}$") & link.rlike(r"\p{L}")))


def is_notice(line: Column) -> Column:
    """Whether boilerplate phrases take up much of a line."""
    lowered, phrases = F.lower(F.btrim(line, F.lit(WHITE_SPACE))), "|".join(BOILERPLATE)
    return lowered.rlike(phrases) & (F.length(F.regexp_replace(lowered, phrases, "")) <= (1 - LEAST_NOTICE) * F.length(lowered))


def line_fails(line: Column) -> Column:
    """Whether one line fails a rule on marks, navigation, boilerplate, shouting or noise."""

    def judge(tokens: Column) -> Column:
        n = F.size(tokens)
        marks = _count(line, r"#*$%&|<>!")
        capitals, letters = _count(line, r"\p{Lu}"), _count(line, r"\p{L}")
        return (
            ((marks >= 3) & (marks >= 0.2 * n))
            | ((capitals >= 10) & (capitals > 0.6 * letters))
            | ((n >= 8) & (F.size(F.array_distinct(tokens)) < 0.5 * n))
            | is_notice(line)
            | is_link_row(line)
        )

    return bound(words(line), judge)


def clean_text(text: Column) -> Column:
    """The text without its failing lines and without lines that repeat an earlier one."""
    return F.array_join(F.filter(F.array_distinct(lines(without_menus(text))), lambda line: ~line_fails(line)), "\n")


def judgement(text: Column) -> Column:
    """What the rules find in a text, as a struct.

    Fields: n_words, word_chars (their characters), n_symbols, n_dup_lines, n_repeat_words,
    clean_text, base_failed and kept.  Null and empty texts have no words and fail.
    """
    content = F.coalesce(text, F.lit(""))
    in_words = bound(
        words(content),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    repeated_lines = bound(lines(content), lambda found: F.size(found) - F.size(F.array_distinct(found)))
    found = F.struct(
        in_words.alias("words"),
        _count(content, r"#*$%&|<>").cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        clean_text(content).alias("clean_text"),
    )

    def decide(j: Column) -> Column:
        n_words, repeated = j["words"]["n_words"], j["words"]["n_repeat_words"]
        failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
        lost_little = F.length(j["clean_text"]) >= (1 - MOST_LOST) * F.length(content)
        return F.struct(
            n_words.alias("n_words"),
            j["words"]["word_chars"].alias("word_chars"),
            j["n_symbols"].alias("n_symbols"),
            j["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            j["clean_text"].alias("clean_text"),
            failed.alias("base_failed"),
            (~failed & lost_little).alias("kept"),
        )

    return bound(found, decide)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines: its counts, and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return documents(spark, data_dir).select("doc_id", judgement(F.col("text")).alias("found")).select("doc_id", "found.*").select(*columns)
