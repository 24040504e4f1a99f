"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Each text is read in two forms: as its plain words in lower case, and as a template, in which numbers,
capitalised names and units turn into typed placeholders, a name of several words into one. Windows of both are matched with those of the
benchmark by hash. Matches in line then have to cover most of the question in either form. The slots of a
template have to agree, too: where the question repeats a value, the document repeats one, and different
values stay different.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.words import windows

#: Words in a window, and how many of them have to be plain words for it to say anything.
WINDOW = 5
PLAIN = 3
#: Bits of the filter that documents pass before the join; it takes 2 MB whatever the benchmark holds.
FILTER_BITS = 24

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: Units of measurement and currencies, as written after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz pound pounds ounce ounces ml cl l "
    "liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years mph kmh °c °f degrees w kw kwh v a hz khz mhz ghz b kb mb gb tb usd eur gbp dollar dollars euro euros "
    "cent cents pounds percent".split())
#: Places by which a match may be shifted against the one before it, as by words put in or left out.
SHIFTS = sorted(range(-5, 6), key=abs)
#: Short forms whose full stop ends no name.
TITLES = frozenset("mr mrs ms dr prof st jr sr".split())
EDGES = ".,;:!?\"'()[]{}«»“”‘’„¡¿…*_`<>。、，．：；！？「」『』（）【】《》〈〉・"
#: Letters of scripts without blanks between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each counts as a word.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")
#: Questions of fewer words are matched as a whole, and fewer plain words in line are no sign of a question.
LEAST = 8
#: Questions of fewer words are part of much ordinary prose, so they count only where they are a whole line.
ALONE = 3


def _hash(shown: str) -> int:
    return int.from_bytes(blake2b(shown.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


PLAIN_WORD, NUMBER_SLOT, NAME_SLOT, UNIT_WORD, NO_WORD, NAME_END = range(6)
KIND = np.uint64(7)
NUMBER_CODE, NAME_CODE, UNIT_CODE = (np.uint64(_hash(shown) & ~7 | NAME_SLOT) for shown in ("<number>", "<name>", "<unit>"))


class Vocabulary(dict):
    """Code of each word: the hash of its lower-case form, with its kind in the last three bits.

    Most words of a text were seen before, and looking them up is far cheaper than the rules.
    """

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        shown = bare.lower()
        if not bare:
            kind = NO_WORD
        elif NUMBER.fullmatch(bare):
            kind = NUMBER_SLOT
        elif shown in UNITS:
            kind = UNIT_WORD
        elif bare[0].isupper():
            ends = word[-1] in ",;:!?)]" or word[-1] == "." and len(shown) > 1 and shown not in TITLES
            kind = NAME_END if ends else NAME_SLOT
        else:
            kind = PLAIN_WORD
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = code = _hash(shown) & ~7 | kind
        return code


def read_words(text: str | None, known: Vocabulary) -> tuple[list[str], np.ndarray]:
    """The words of a text, without those of punctuation alone, and their codes."""
    text = text or ""
    words = (text if text.isascii() else SPACELESS.sub(r" \g<0> ", text)).split()
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    blank = (codes & KIND) == NO_WORD
    if blank.any():
        words, codes = [word for word, out in zip(words, blank.tolist(), strict=True) if not out], codes[~blank]
    return words, codes


def template(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes with placeholders, which of them are slots, and the word that each begins with.

    A unit is a placeholder only behind a number.
    """
    kinds = codes & KIND
    number, name = kinds == NUMBER_SLOT, (kinds == NAME_SLOT) | (kinds == NAME_END)
    unit = kinds == UNIT_WORD
    unit[1:] &= number[:-1]
    unit[:1] = False
    shown = codes.copy()
    shown[number], shown[name], shown[unit] = NUMBER_CODE, NAME_CODE, UNIT_CODE
    first = np.ones(len(codes), bool)
    first[1:] = ~(name[1:] & (kinds[:-1] == NAME_SLOT))
    return shown[first], (number | name | unit)[first], np.flatnonzero(first)


def template_windows(shown: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows, and the starts of those with enough plain words."""
    if len(shown) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    plain = np.concatenate([[0], np.cumsum(~slot)])
    return windows(shown, WINDOW), np.flatnonzero(plain[WINDOW:] - plain[:-WINDOW] >= PLAIN)


def _slots(words: list[str], slot: np.ndarray, begins: np.ndarray, at: int) -> str:
    """The values in a window of the template, one a line; plain words have none."""
    ends = [*begins[at + 1:at + WINDOW + 1].tolist(), len(words)]
    return "\n".join(" ".join(word.strip(EDGES).lower() for word in words[begin:end]) if valued else "" for begin, end, valued in zip(
        begins[at:at + WINDOW].tolist(), ends, slot[at:at + WINDOW].tolist(), strict=False))


def lines_of(text: str | None, width: int, known: Vocabulary) -> np.ndarray:
    """Where the lines of exactly ``width`` words begin, as places of the text's words."""
    counts = np.array([len(read_words(line, known)[1]) for line in (text or "").split("\n")])
    return (np.cumsum(counts) - counts)[counts == width]


def text_windows(text: str | None, known: Vocabulary, passing: np.ndarray | None = None,
                 widths: tuple[int, ...] = ()) -> list[tuple[int, int, int, str | None]]:
    """Hash, place and first word of each window in both forms, with the values of its slots in a template.

    Of equal runs of one of the other ``widths``, which stand for whole questions, the first is enough.
    """
    def chosen(hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        if passing is not None:
            starts = starts[passing[(hashes[starts] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
        return list(zip(hashes[starts].view(np.int64).tolist(), starts.tolist(), strict=True))

    words, codes = read_words(text, known)
    exact = windows(codes | KIND, WINDOW)
    found = [(window, at, at, None) for window, at in chosen(exact, np.arange(len(exact)))]
    for width in widths:
        runs = windows(codes | KIND, width)
        starts = lines_of(text, width, known) if width < ALONE else np.arange(len(runs))
        found += [(window, at, at, None) for window, at in chosen(runs, starts[np.unique(runs[starts], return_index=True)[1]])]
    shown, slot, begins = template(codes)
    return found + [(window, at, int(begins[at]), _slots(words, slot, begins, at))
                    for window, at in chosen(*template_windows(shown, slot))]


def item_windows(text: str | None, known: Vocabulary) -> list[tuple]:
    """The windows of a question, with their width, the places that those of one form cover, and all places of the template."""
    codes = read_words(text, known)[1]
    if 0 < len(codes) < LEAST:
        return [(int(windows(codes | KIND, len(codes)).view(np.int64)[0]), 0, 0, None, len(codes), len(codes), len(codes))]
    found, places = text_windows(text, known), len(template(codes)[0])
    out = []
    for form in ([row for row in found if row[3] is None], [row for row in found if row[3] is not None]):
        size = len({at + k for _, at, _, _ in form for k in range(WINDOW)})
        out += [(*row, WINDOW, size, places) for row in form]
    return out


def consistent(pairs: list[tuple[str, str]]) -> bool:
    """Whether the slot values of question and document match one to one."""
    there, back = dict(pairs), {b: a for a, b in pairs}
    return all(there[a] == b and back[b] == a for a, b in pairs)


def lines(matches: list) -> list[tuple[int, list]]:
    """Runs of matches in line, each with the number of the question's places that it covers.

    ``matches`` are in order of the document. A run goes on at a neighbouring offset where words were put in or left out.
    """
    ends: dict[int, int] = {}  # offset: last match there
    covered, before = [], []
    for k, match in enumerate(matches):
        at, item_at, width = match["at"], match["item_at"], match["width"]
        best, last = width, None
        for shift in SHIFTS:
            if (end := ends.get(at - item_at + shift)) is not None:
                more = min(width, item_at - matches[end]["item_at"], at - matches[end]["at"])
                if more > 0 and covered[end] + more > best:
                    best, last = covered[end] + more, end
        covered.append(best)
        before.append(last)
        ends[at - item_at] = k
    out = []
    for end in ends.values():
        run, k = [], end
        while k is not None:
            run.append(matches[k])
            k = before[k]
        out.append((covered[end], run[::-1]))
    return out


def plain_words(run: list) -> int:
    """How many of the question's places with plain words are covered by matches in line."""
    return len({place for match in run for place, value in enumerate(
        (match["item_slots"] or "\n" * (match["width"] - 1)).split("\n"), match["item_at"]) if not value})


def agrees(run: list) -> bool:
    """Whether matches in line have the same words in the same places, but for values that change alike."""
    if run[0]["slots"] is None:
        return True
    pairs, first, last = set(), set(), set()
    for match in run:
        values = list(zip(match["item_slots"].split("\n"), match["slots"].split("\n"), strict=True))
        for k, pair in enumerate(values, match["item_at"]):
            (first if k == 0 else last if k == match["places"] - 1 else pairs).add(pair)
    # Names around the question may run on into its first and its last one.
    def parts(edge: set, cut) -> list[list[tuple[str, str]]]:
        if len(edge) != 1:
            return [list(edge)]
        (asked, said), = edge
        words = said.split(" ")
        return [[(asked, " ".join(cut(words, k)))] for k in range(len(words))]

    return any(consistent([*pairs, *begin, *end]) for begin in parts(first, lambda words, k: words[k:])
               for end in parts(last, lambda words, k: words[:len(words) - k]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``coverage``, ``start``.

    ``coverage`` is the share of the item's words that lie in windows which the document has in line, from
    word ``start`` on, in the form that covers more. Items of fewer than eight words are held where all their words follow each
    other, whatever their capitals, and those of one or two words only where they are a whole line; a template counts only
    with eight plain words in line. In scripts without blanks between words, each letter counts as a word. Null
    and empty texts hold nothing; each pair is returned once, however often rows repeat.
    """
    def keyed(table: DataFrame, key: str, body: str) -> DataFrame:
        # Different texts of one id are told apart by their hashes.
        return table.select(F.col(key).cast("long").alias("key"), F.xxhash64(body).alias("body"), F.col(body).alias("text")).where(
            "key is not null")

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary()
        for batch in batches:
            yield pd.DataFrame([(key, body, *row) for key, body, said in zip(batch["key"], batch["body"], batch["text"], strict=True)
                                for row in item_windows(said, known)],
                               columns=["item", "item_body", "window", "item_at", "item_word", "item_slots", "width", "size", "places"])

    questions = saved(keyed(benchmark, item_id, item_text).distinct().mapInPandas(
        items, "item long, item_body long, window long, item_at long, item_word long, item_slots string, width long, size long, "
        "places long"),
        "questions")

    # At most 2**FILTER_BITS numbers come to the driver.
    prefixes = questions.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()["bit"]
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[prefixes.to_numpy(np.int64)] = True
    # Fewer than LEAST numbers.
    widths = tuple(row["width"] for row in questions.where(F.col("width") != WINDOW).select("width").distinct().collect())
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passing, known = np.unpackbits(packed.value).view(bool), Vocabulary()
        for batch in batches:
            yield pd.DataFrame([(key, body, *row) for key, body, said in zip(batch["key"], batch["body"], batch["text"], strict=True)
                                for row in text_windows(said, known, passing, widths)],
                               columns=["key", "body", "window", "at", "word", "slots"])

    matches = keyed(docs, doc_id, text).mapInPandas(
        passages, "key long, body long, window long, at long, word long, slots string").join(questions, "window")
    paired = matches.groupBy("key", "body", "item", "item_body", "size", F.col("slots").isNull().alias("exact")).agg(
        F.collect_set(F.struct("at", "item_at", "width", "places", "word", "item_word", "item_slots", "slots")).alias("found"),
        F.sum("width").alias("most"))

    @F.pandas_udf("covered long, start long")
    def held(found: pd.Series, sizes: pd.Series, forms: pd.Series) -> pd.DataFrame:
        out = []
        for rows, size, exact in zip(found, sizes, forms, strict=True):
            runs = lines(sorted(rows, key=lambda row: (row["at"], row["item_at"])))
            out.append(max(((covered, min(0, run[0]["item_word"] - run[0]["word"])) for covered, run in runs
                            if covered >= coverage * size and plain_words(run) >= (min(LEAST, size) if exact else LEAST) and agrees(run)),
                           default=(0, 0)))
        return pd.DataFrame(out, columns=["covered", "start"])

    scored = paired.where(F.col("most") >= F.lit(coverage) * F.col("size")).withColumn("held", held("found", "size", "exact")).where(
        "held.covered > 0")
    best = scored.groupBy(F.col("key").alias(doc_id), F.col("item").alias(item_id)).agg(
        F.max(F.struct((F.col("held.covered") / F.col("size")).alias("coverage"), "held.start")).alias("best"))
    return best.select(doc_id, item_id, "best.coverage", (-F.col("best.start")).alias("start"))
