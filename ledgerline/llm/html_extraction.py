"""Extracts the main text of web pages with templates deduced from the pages of each host.

Pages of a host come from one template (after Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages",
2003). Its tokens are the containers, the elements that mark something in them, and the blocks of text. A token's
occurrence vector says how often it occurs on each page, and tokens with equal vectors form a class. Two kinds of
classes are valid and nest into the template:

* texts that most pages have, which fill a container and leave no slot in it: notices, adverts, teasers;
* containers that repeat together with a byline inside them: records such as reader comments.

What remains are slots. Those inside the container that holds most of their text are the article. A sentence that every
article repeats stays, as its container has slots. A host with a single page has nothing to compare texts with, so that only
records and names tell there. Names such as "sidebar" only hint at what is outside: a container with most of the page's text
stays, whatever its name.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved
from ledgerline.llm.url_filter import url_host

#: Comments, elements whose content is no markup, and tags with their attributes.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split())
CONTAINERS = frozenset("article body div li main section table tbody td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("blockquote p pre".split())
#: Elements that mark who wrote something and when, with or without a class.
BYLINES = frozenset("address cite time".split())
#: Containers that may hold a record, and those that are part of a list or table around them.
RECORDS = frozenset("article div li section".split())
PARTS = frozenset("li table tbody td".split())
#: Elements that never hold the article, words in the class, id or role of those that hardly do, and words that may go with them.
OUTSIDE = frozenset("aside button dialog footer head menu nav object select svg".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related responses search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box container content global inner item items left link links list main outer page post posts primary "
    "reader right secondary section site slot thread top user wrap wrapper".split())
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: A container has no slot if texts of the template are this share of its text.
FILLED = 0.9
#: Records and texts of the template leave at least this share of a host's text. Otherwise its pages are copies or consist of records.
REST = 0.1
#: Containers and marks count from this share of a host's pages on, as few pages may have comments.
SUPPORT = 0.05
#: An article or main element is the article's if it holds this share of the text.
REAL = 0.3
#: A container goes on being the article's while one inside it holds this share of its text.
MOST = 0.7


def _hinted(name: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element is outside the article, as "cookie-notice" but not "has-sidebar" does."""
    if name == "form":
        return True
    if name in HEADINGS or name in ("html", "body", "main", "article") or "=" not in attributes:
        return False
    for value in " ".join("".join(found) for found in NAMED.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", value)) - {""}
        if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | LAYOUT_WORDS:
            return True
    return False


def _token(name: str, attributes: str) -> str:
    """A container with its classes, without long numbers, which name single pages."""
    found = CLASS.search(attributes) if "=" in attributes else None
    classes = re.sub(r"\d{3,}|[/@]", "", "".join(filter(None, found.groups()))).split() if found else []
    return ".".join([name, *sorted(classes)])


def read_page(page: str | None) -> tuple[list[tuple[str, str]], Counter[str]]:
    """The blocks of text outside menus, notices and the like, each with the path of its containers, and how often
    each container and mark occurs. A mark is a heading, a paragraph or an element with a class: ``path/@name``."""
    blocks: list[tuple[str, str, tuple[int, ...]]] = []
    seen: Counter[str] = Counter([""])
    pieces: list[str] = []
    stack = [("", "", False, ())]  # name, path, whether it is outside, numbers of the elements around it with a hint
    hints = 0

    def end_block() -> None:
        if not stack[-1][2] and (text := " ".join(markup.unescape("".join(pieces)).split())):
            blocks.append((stack[-1][1], text, stack[-1][3]))
        pieces.clear()

    def close(at: int) -> None:
        end_block()
        del stack[at:]

    page, last = page or "", 0
    for found in PIECE.finditer(page):
        if not stack[-1][2]:
            pieces.append(page[last:found.start()])
        last = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name
                       or name in INLINE and stack[k][0] not in INLINE), 0)
            if at and name not in INLINE:
                close(at)
            elif at and stack[at][0] == name:
                del stack[at:]
        elif name in VOID:
            if name != "wbr":  # a word goes on behind it
                pieces.append(" ")
            if name == "hr":
                end_block()
        else:
            _, path, outside, around = stack[-1]
            if name not in INLINE:
                # A new block ends an open paragraph, and the head if its end tag is missing.
                at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)
                if at and (stack[at][0] in ("p", "head") or stack[at][0] == name == "li"):
                    close(at)
                else:
                    end_block()
                _, path, outside, around = stack[-1]
            hidden = outside or name in OUTSIDE or name == "header" and "/article" not in path and "/main" not in path
            hinted = not hidden and _hinted(name, found[4])
            if hidden and not outside or hinted:
                end_block()
            if hinted:
                hints += 1
                around = (*around, hints)
            if not hidden:
                token = "@h" if name in HEADINGS else "@p" if name in PARAGRAPHS else _token(name, found[4])
                if name in CONTAINERS:
                    path = f"{path}/{token}"
                    seen[path] += 1
                elif token[0] == "@" or "." in token or name in BYLINES:
                    seen[f"{path}/@{token.lstrip('@')}"] += 1
            stack.append((name, path, hidden, around))
    if not stack[-1][2]:
        pieces.append(page[last:])
    end_block()
    held: dict[int, int] = defaultdict(int)
    for _, text, around in blocks:
        for hint in around:
            held[hint] += len(text)
    least = sum(len(text) for _, text, _ in blocks) / 2
    return [(path, text) for path, text, around in blocks if all(held[hint] > least for hint in around)], seen


def block_key(path: str, text: str = "") -> int:
    """A number for a text in its place, or for a container; never 0."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) or 1


def _above(path: str) -> list[str]:
    """The path and those of all containers around it."""
    parts = path.split("/")
    return ["/".join(parts[:k]) for k in range(1, len(parts) + 1)]


def page_tokens(pages: DataFrame, host: str, html: str) -> DataFrame:
    """The frequent tokens of each host: containers and marks (``block`` 0), and texts on at least half of its different pages.

    Each has its ``pages``, occurrences (``times``), characters, and a digest of its occurrence vector.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for site, key, page in zip(batch["host"], batch["key"], batch["html"], strict=True):
                blocks, seen = read_page(page)
                chars: dict[tuple[str, int], int] = defaultdict(int)
                for path, text in blocks:
                    chars[path, block_key(path, text)] += len(text)
                    for around in _above(path):
                        chars[around, 0] += len(text)
                out += [(site, path, 0, key, times, chars.pop((path, 0), 0)) for path, times in seen.items()]
                out += [(site, path, block, key, 1, n) for (path, block), n in chars.items()]
            yield pd.DataFrame(out, columns=["host", "path", "block", "key", "times", "chars"])

    rows = pages.select(F.col(host).alias("host"), F.xxhash64(html).alias("key"), F.col(html).alias("html"))
    # Equal pages count once.
    found = rows.mapInPandas(count, "host string, path string, block long, key long, times long, chars long").groupBy(
        "host", "path", "block", "key").agg(F.max("times").alias("times"), F.max("chars").alias("chars")).groupBy("host", "path", "block").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("times").alias("times"), F.sum("chars").alias("chars"),
        F.bit_xor(F.xxhash64("key", "times")).alias("vector"))
    found = saved(found, "found")
    sizes = lookup(found.where("path = '' and block = 0").select(F.col("host").alias("site"), F.col("pages").alias("all_pages")), "sizes")
    least = F.when(F.col("block") == 0, SUPPORT).otherwise(0.5) * F.col("all_pages")
    return found.join(sizes, F.col("host").eqNullSafe(F.col("site"))).where(F.col("pages") >= least).drop("site")


def _name(path: str) -> str:
    """The element that a path ends in."""
    return path[path.rfind("/") + 1:].split(".")[0]


def _box(path: str) -> str:
    """The container that a text fills; lists and tables are part of the one around them."""
    while _name(path) in PARTS:
        path = path[:path.rfind("/")]
    return path


def find_records(structure: pd.DataFrame) -> list[str]:
    """Containers that repeat on a page, each time with one byline, and hold text but no heading."""
    tokens = list(zip(structure["path"], structure["vector"], structure["times"], structure["chars"], strict=True))
    repeated = {path: (vector, times, chars) for (path, vector, times, chars), pages in zip(tokens, structure["pages"], strict=True)
                if times > pages and "@" not in path and _name(path) in RECORDS}
    bylines, texts, headed = set(), set(), set()
    for path, vector, times, chars in tokens:
        for around in _above(path)[:-1]:
            if around in repeated:
                of_class, occurs, holds = repeated[around]
                if path.endswith("/@h"):
                    headed.add(around)
                elif path.endswith("/@p") or chars * 2 > holds:
                    texts.add(around)
                elif vector == of_class and times == occurs:
                    bylines.add(around)
    found = bylines & texts - headed
    return sorted(path for path in found if not found & set(_above(path)[:-1]))


def deduce_template(tokens: pd.DataFrame) -> tuple[str, list[int]]:
    """The container of the article in one host's template, and the keys of the texts and records that are no part of it.

    The article or main element with the most text in slots is the container if it holds a real share of it. Else
    the way leads from the page down while one container holds most of the text.
    """
    structure = tokens[tokens["block"] == 0]
    chars = dict(zip(structure["path"], structure["chars"].astype(int), strict=True))
    alike = tokens[(tokens["block"] != 0) & (tokens["pages"] > 1) & (tokens["pages"] * 2 > tokens["all_pages"])]
    fills: dict[str, int] = defaultdict(int)
    for path, n in zip(alike["path"], alike["chars"], strict=True):
        for around in _above(path):
            fills[around] += int(n)
    filled = [(path, block, int(n)) for path, block, n in zip(alike["path"], alike["block"], alike["chars"], strict=True)
              if _box(path) and fills[_box(path)] >= FILLED * chars.get(_box(path), 0)]
    records = [(path, block_key(path), chars[path]) for path in find_records(structure)]
    if chars[""] - sum(n for *_, n in records) < REST * chars[""]:
        records = []
    gone = {path for path, *_ in records}
    filled = [entry for entry in filled if gone.isdisjoint(_above(entry[0]))]
    if chars[""] - sum(n for *_, n in records + filled) < REST * chars[""]:
        filled = []
    for path, _, n in records + filled:
        for around in _above(path):
            if around in chars:
                chars[around] -= n
    # The article's container is on most pages, and one that is named for it or occurs once on each.
    most = structure[structure["pages"] * 2 >= structure["all_pages"]]
    once = set(most["path"][most["times"] == most["pages"]])
    holds = {path: chars[path] for path in most["path"] if "@" not in path and (path in once or _name(path) in ("article", "main"))}
    order = sorted(holds, key=lambda path: (-holds[path], path))
    named = [path for path in order if _name(path) in ("article", "main")]
    at = named[0] if named and holds[named[0]] >= REAL * holds[""] else ""
    for path in named if at else order:
        if path.startswith(f"{at}/") and holds[path] >= MOST * holds[at]:
            at = path
    return at, [key for _, key, _ in records + filled]


def extract_article(page: str | None, article: str | None, template: frozenset[int] = frozenset()) -> str:
    """The slots inside the article's container, or all slots outside menus and the like if the page has none there.

    A page that has the template's texts alone keeps them.
    """
    blocks, _ = read_page(page)
    slots = blocks
    if template:
        outside = {path: any(block_key(around) in template for around in _above(path)) for path in {path for path, _ in blocks}}
        slots = [(path, text) for path, text in blocks if not outside[path] and block_key(path, text) not in template] or blocks
    return " ".join([text for path, text in slots if f"{path}/".startswith(f"{article or ''}/")] or [text for _, text in slots])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """All rows of ``pages`` with ``text``, the article in page order; empty if there is none.

    Null or empty html gives an empty text. Pages without a host count as one host.
    """
    sited = pages.withColumn("__host", F.coalesce(url_host(url), F.lit("")))
    tokens = saved(page_tokens(sited, "__host", html), "tokens")

    def deduce(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        article, template = deduce_template(found)
        return pd.DataFrame({"__host": [key[0]], "__article": [article], "__template": [template]})

    # Few rows per host, however many pages it has: only what is on at least half of them.
    articles = tokens.groupBy("host").applyInPandas(deduce, "__host string, __article string, __template array<long>")

    @F.pandas_udf("string")
    def extract(bodies: pd.Series, containers: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([extract_article(body, article, frozenset(() if template is None else template))
                          for body, article, template in zip(bodies, containers, templates, strict=True)], dtype=object)

    return sited.join(lookup(articles, "articles"), "__host", "left").withColumn(
        "text", extract(F.col(html), F.col("__article"), F.col("__template"))).drop("__host", "__article", "__template")
