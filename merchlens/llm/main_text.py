"""The main text of web pages, with site templates found by counting.

Every container element of a page (navigation, sidebar, list, division and so on) gets a
hash of its text. Containers that recur on many pages of a host, around different other
text, belong to the site's template and are deleted. So do single passages (paragraphs,
list items, quotes) and the lists of an article, but only on many more pages, as articles
quote each other. A heading goes only with what it stands before, a table of an article
stays, and so does whatever holds most of its page's text. What names itself as furniture,
by its tag or by a word of its class or id, goes too, as a rare host has too few pages to
count.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import stored

ship_with_udfs(__name__)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</([A-Za-z][^\s/>]*)[^>]*>?|<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is never text of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "select", "button", "object"}
MAIN = {"article", "main"}
FURNITURE = {"nav", "aside", "footer", "form", "menu", "dialog", "head"}
CONTAINERS = FURNITURE | {"header", "div", "section", "ul", "ol", "dl", "table", "figure"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PASSAGES = HEADINGS | {"p", "li", "blockquote"}
LISTS = {"ul", "ol", "dl", "figure"}
# A subtree with more of the page's text is no template: where the main element is marked, and where it is not.
LARGEST_PART = {True: 0.75, False: 0.5}
# Elements that neither start nor end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# Words in a class, id or role that name furniture.
FURNITURE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies footer "
                      "menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored "
                      "subscribe".split())
# Around a template, at least one in so many different pages tells another story.
MOST_ALIKE = 10

PAGE = "blocks array<struct<text:string,within:array<int>>>, containers array<struct<hash:long,around:long,passage:boolean>>, whole long"


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _wrappers(blocks: list, mains: list, by_tag: list) -> set:
    """The marks of elements that hold the page's main or article element, so are no furniture.

    Names such as "has-sidebar" describe the layout there. Articles inside furniture are
    comments or teasers where another stands outside, or more text than theirs does.
    """
    found: set = set()
    for tag in ("main", "article"):
        marks = [m for t, m in mains if t == tag and not any(by_tag[i] for i in m)]
        if marks and not any(found.issuperset(m) for m in marks):
            outside = sum(len(b[0]) for b in blocks if found.issuperset(b[2]))
            if tag == "main" or sum(len(b[0]) for b in blocks if b[2][:len(marks[0])] == marks[0]) > outside:
                found.update(marks[0])
    return found


def page_blocks(source: str) -> tuple[list, list, int]:
    """The text blocks of a page, its containers and the hash of all blocks.

    Only blocks that can be main text count: those outside furniture, and in the main element
    if there is one. Adverts and menus that change thus make no new page. A block is (text,
    indexes of its containers), a container is (hash of its blocks, hash of a block around it,
    is a passage); its hash is 0 if it has no blocks or most of the page's text.
    """
    blocks, sums, stack, text = [], [], [], []  # stack: (tag, in main, marks of furniture, containers)
    state = ("", False, (), ())
    passages: set = set()
    headings: set = set()
    by_tag, mains = [], []  # whether a mark comes from the tag; (tag, marks) of the main elements

    def flush():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            inside = list(state[3])
            if state[0] in PASSAGES:
                inside.append(len(sums))
                sums.append(0)
                passages.add(inside[-1])
                if state[0] in HEADINGS:
                    headings.add(inside[-1])
            blocks.append((joined, state[1], state[2], inside))

    def leave(tags):
        """End the innermost open passage of ``tags`` that no container separates from here."""
        nonlocal state
        for i, tag in enumerate([state[0], *(s[0] for s in stack[::-1])]):
            if tag in tags:
                state = stack[len(stack) - i - 1]
                del stack[len(stack) - i - 1:]
            if tag not in PASSAGES or tag in tags:
                return

    at = 0
    while match := _TOKEN.search(source, at):
        text.append(source[at:match.start()])
        at = match.end()
        closing, opening = (match[1] or "").lower(), (match[2] or "").lower()
        if (closing or opening) in INLINE:
            if opening == "br":
                text.append(" ")
            continue
        if not (closing or opening):
            continue
        flush()
        if opening and (state[0] == "p" or state[0] in HEADINGS and opening in HEADINGS):
            state = stack.pop()  # these end where the next block starts
        if opening == "li":
            leave({"li"})
        if opening == "svg" and match[3].endswith("/"):
            continue
        if opening in RAW:
            end = re.compile(rf"</{opening}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif opening in CONTAINERS or opening in MAIN or opening in PASSAGES:
            names = {w for m in _NAMED.findall(match[3]) for w in re.split(r"[\s_-]+", "".join(m).lower())}
            furniture = opening in FURNITURE or bool(names & FURNITURE_WORDS) or (opening == "header" and not state[1])
            marks = state[2]
            if furniture:
                marks = (*marks, len(by_tag))
                by_tag.append(opening in FURNITURE or opening == "header")
            if opening in MAIN:
                mains.append((opening, marks))
            stack.append(state)
            inside = state[3]
            if opening in CONTAINERS and not (opening == "table" and state[1]):
                inside = (*inside, len(sums))
                sums.append(0)
                if opening in LISTS and state[1]:
                    passages.add(inside[-1])
            state = (opening, state[1] or opening in MAIN, marks, inside)
        elif closing in PASSAGES:
            leave(HEADINGS if closing in HEADINGS else {closing})
        elif closing in CONTAINERS or closing in MAIN:
            depth = next((i for i, s in enumerate([*stack, state][::-1]) if s[0] == closing), None)
            if depth is not None:
                state = stack[len(stack) - depth - 1]
                del stack[len(stack) - depth - 1:]
    text.append(source[at:])
    flush()
    wrappers = _wrappers(blocks, mains, by_tag)
    outside = [b for b in blocks if wrappers.issuperset(b[2])]
    has_main = any(b[1] for b in outside)
    kept, whole = [(b[0], b[3]) for b in outside if b[1] or not has_main], 0
    # A heading recurs, and goes, only together with the block after it.
    for k, i in [(k, i) for k, (_, within) in enumerate(kept[:-1]) for i in within if i in headings]:
        kept[k + 1][1].append(i)
    hashes, sizes = [_hash(joined) for joined, _ in kept], [0] * len(sums)
    for k, (joined, within) in enumerate(kept):
        whole += hashes[k]
        for i in within:
            sums[i] += hashes[k]
            sizes[i] += len(joined)
    largest = LARGEST_PART[has_main] * sum(len(joined) for joined, _ in kept)
    # The block that stands for a text is picked by a draw that long blocks nearly always win: texts with the same
    # story get the same one, though a counter or date differs.
    order = sorted(range(len(kept)), key=lambda k: -log((hashes[k] % 2**32 + 1) / (2**32 + 1)) / len(kept[k][0]) ** 2)

    def around(i: int) -> int:
        return next((hashes[k] for k in order if i not in kept[k][1]), 0)

    return kept, [(_signed(s), around(i), i in passages) if 0 < sizes[i] <= largest else (0, 0, False) for i, s in enumerate(sums)], _signed(whole)


def _parsed(source: str) -> Column:
    @F.pandas_udf(PAGE)
    def parsed(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_blocks(p or "") for p in pages], columns=["blocks", "containers", "whole"])
    return parsed(source)


def extract_main_text(pages: DataFrame, least_pages: int = 5, least_quoting: int = 50) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    The text is that of the article or main element, or of the whole body where a page has
    none, without furniture and template. White space within a block is one blank; blocks
    are joined by an empty line. A container is template if it recurs around at least
    ``least_pages`` different texts of the host, however many pages that has; a
    single passage or list needs ``least_quoting``. Pages that tell the same story beside
    different small print count once. Null html gives an empty text. Pages without a readable
    host share one. Repeated rows each give a row, and count as one page.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    parsed = stored(pages.select("page_id", "url", F.monotonically_increasing_id().alias("at"), host.alias("host"),
                                 _parsed("html").alias("page")).select("page_id", "url", "at", "host", "page.*"), "page-blocks")
    found = parsed.select("at", "host", "whole", F.posexplode("containers").alias("place", "c")).where("c.hash <> 0").select(
        "at", "host", "whole", "place", "c.*")
    key = ["host", "hash", "passage"]
    texts = found.select(*key, "around", "whole").distinct().groupBy(*key, "around").agg(F.count("*").alias("pages"))
    texts = texts.groupBy(*key).agg(F.count("*").alias("texts"), F.sum("pages").alias("pages"))
    recurs = F.col("texts") >= F.when(F.col("passage"), least_quoting).otherwise(least_pages)
    template = stored(texts.where(recurs & (F.col("texts") * MOST_ALIKE >= F.col("pages"))).select(*key), "site-templates")
    dropped = stored(found.join(template, key).groupBy("at").agg(F.collect_list("place").alias("dropped")), "template-places")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["within"], F.col("dropped")), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return parsed.join(dropped, "at", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
