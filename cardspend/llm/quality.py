"""Line-first cleaning of documents with Spark SQL functions only.

Each line is judged: symbol litter, table and navigation rows, shouting,
stuttering and known boilerplate fail, and so do menus with one item per line: runs
of short lines that end no sentence, some of them labels that lead to parts of a
site. Other short lines, such as those of poems, lists and code, stay. Failing lines are
removed; a document that loses too much of its text that way is rejected, as are
documents with too few words or with too many words inside repeated eight-word windows.

* A null or empty text has no words: all counts are 0 and it is rejected.
* Repeated rows are judged one by one and get equal results.
* Other columns pass through; result columns replace input columns of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
LITTER = "[^#*$%&|<>]+"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A document stays if the lines that remain hold at least this share of its characters.
MIN_KEPT_SHARE = 0.5
# A line fails with more litter characters than this share of its words,
MAX_LITTER_PER_WORD = 0.3
# or if it has a phrase of page furniture and no more words than this.
BOILERPLATE_WORDS = 20
BOILERPLATE = (r"(?i)\b(cookies?|all rights reserved|privacy policy|terms of (use|service)|enable javascript|"
               r"subscribe|sign (in|up)|log ?in|share (this|on)|read more|click here|skip to content)\b")
# A menu item has at most so many characters and four words, and ends no sentence.
ITEM_CHARS = 40
ITEM_LINE = r"\A\s*+(?:\S++\s*+){1,4}+\z"
SENTENCE_END = r"[.!?:;,\u2026\u3002\uff01\uff1f\uff1a\uff1b\uff0c\u3001\u0964\u061f][\"'\u201d\u2019\u00bb)\]]*\s*\z"
# Lines that are nothing but the label of a usual part of a site.
LABEL = (r"(?i)\A\s*+(home( ?page)?|start ?page|news|latest news|about( us)?|contacts?|contact us|site ?map|search|help|faqs?|"
         r"support|log ?in|log ?out|sign (in|up|out)|register|my account|menu|archives?|privacy( policy)?|terms( of (use|service))?|"
         r"imprint|careers|press|shop|cart|startseite|kontakt|impressum|suche|datenschutz|hilfe|anmelden|accueil|recherche|"
         r"mentions l\u00e9gales|connexion|aide|inicio|contacto|buscar|ayuda|aviso legal)\s*+\z")
# Of marks for lines (l: label, i: other line like a menu item, b: blank, p: other), all in runs
# of four items or more from a place on where two labels are near.
ITEM_RUN = r"(?:(?!\A)\G|(?=[il]b*+[il]b*+[il]b*+[il])(?=[ib]{0,40}+l[ib]{0,40}+l))[ilb]"
# Three or more such items in one line; a slash or middle dot within a word or number sets nothing apart.
_PART = r"(?:[^\s/\u00b7\u2022\u2219\u22c5|\u203a\u00bb\u2192]|[/\u00b7](?![\s\p{Lu}]))++"
_ITEM = rf"{_PART}(?:\s++{_PART}){{0,3}}+"
_BETWEEN = r"\s*+[/\u00b7\u2022\u2219\u22c5|\u203a\u00bb\u2192]\s*+"
JOINED_ITEMS = rf"\A\s*+(?:{_BETWEEN})?+{_ITEM}(?:{_BETWEEN}{_ITEM}){{2,}}+(?:{_BETWEEN})?+\s*+\z"


def words_of(text: Column) -> Column:
    """Words between the ASCII white-space characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def line_passes(line: Column) -> Column:
    """True for a line of prose by itself; blank lines pass."""
    n_words = F.size(F.split(F.trim(line), " +"))
    litter = F.length(F.regexp_replace(line, LITTER, ""))
    shouting = line.rlike(r"!!") & (line == F.upper(line)) & (line != F.lower(line))
    furniture = line.rlike(BOILERPLATE) & (n_words <= BOILERPLATE_WORDS)
    stutter = line.rlike(r"(?:^| )(\S+)(?: \1){3}(?: |$)")
    joined_items = line.rlike(JOINED_ITEMS) & ~line.rlike(SENTENCE_END)
    return ~((litter > MAX_LITTER_PER_WORD * n_words) | shouting | stutter | furniture | joined_items)


def _clean(lines: Column) -> Column:
    """The text of the lines that pass and are in no menu."""
    marks = F.array_join(F.transform(lines, lambda line: F.when(F.length(F.trim(line)) > ITEM_CHARS, "p")
                                     .when(line.rlike(r"\A\s*+\z"), "b").when(line.rlike(LABEL), "l")
                                     .when(line.rlike(ITEM_LINE) & ~line.rlike(SENTENCE_END), "i").otherwise("p")), "")
    marks = F.split(F.regexp_replace(marks, ITEM_RUN, "x"), "")
    return F.array_join(F.zip_with(lines, marks, lambda line, mark: F.when((mark != "x") & line_passes(line), line)), "\n")


def _repeated_words(words: Column) -> Column:
    """Words in windows of eight words that occur at least twice in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        # positions of repeated windows, in order; each adds the words up to the next one
        ordered = F.transform(F.array(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
                              lambda s: F.array_sort(F.transform(
                                  F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                                           | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))),
                                  lambda x: x["i"])))
        return F.get(F.transform(ordered, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))

    # most texts repeat nothing, which distinct hashes show without sorting positions
    found = F.transform(F.array(windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, F.get(found, F.lit(0))).otherwise(F.lit(0).cast("long"))


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed``, ``clean_text`` (without failing lines) and ``kept``."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    with_word = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
    # a filter on the result can't cross a generator, and so doesn't split or judge the text again
    counted = (
        documents
        .withColumn("_words", F.explode(F.array(words_of(F.col(text)))))
        .withColumn("_joined", F.array_join("_words", ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length("_joined").cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace("_joined", LITTER, "")).cast("long"))
        .withColumn("n_dup_lines", F.get(F.transform(
            F.array(with_word), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")), F.lit(0)))
        .withColumn("_judged", F.explode(F.array(F.struct(
            _repeated_words(F.col("_words")).alias("repeated"),
            _clean(lines).alias("clean")))))
        .withColumn("n_repeat_words", F.col("_judged.repeated"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("_enough", F.coalesce(F.length("_judged.clean") >= MIN_KEPT_SHARE * F.length(text), F.lit(False)))
        .withColumn("clean_text", F.col("_judged.clean")))
    return counted.withColumn("kept", ~F.col("base_failed") & F.col("_enough")) \
        .drop("_words", "_joined", "_judged", "_enough")
