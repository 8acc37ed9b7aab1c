"""Main text of web pages, by deducing the template that the pages of a host share.

Each page is read as a nest of containers (``body/div.ad``, ``body/article`` and so on) with blocks of
text in them. Containers and blocks that occur on the same pages of a host, equally often, form an
equivalence class. Blocks of a class that covers enough pages and has several members are the host's
template. The main text is what else a page says in its articles or, without these, in its body.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.url_model import host_of
from vaultline.operators.crowded import crowded_keys, dealt_out, repeated
from vaultline.sources.checkpoints import materialised

#: A comment, an element whose content is not text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
#: Class names that say what a container has or lacks, not what it is.
QUALIFIERS = re.compile(r"(?:has|with|without|no)[-_]")
#: Text on fewer different pages of a host is never taken for its template.
LEAST_PAGES = 3
#: Templates with at most this many blocks in all (8 bytes each) are broadcast.
BROADCAST_BLOCKS = 2_000_000
#: Tags inside a line of text; every other tag ends the block before it.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that hold no text, and those of the whole page.
NO_CONTAINERS = set("area base col embed hr input link meta param source track html head body".split())
#: A block of any kind ends these if they are still open.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: What else a tag ends if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Containers beside the article, by tag or by a word of their class, id or role.
SIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: What readers or other articles say; an article in such a container is not the page's own.
OTHERS_WORDS = set("comment comments disqus related replies reply".split())
#: Class names of the container that holds the article on pages without an article element.
CONTENT_NAMES = set("article content entry main page post story text".split())
#: What a reader can fill in or press.
CONTROLS = {"input", "select", "textarea", "button"}
HIDDEN = re.compile(r"type\s*=\s*[\"']?hidden", re.IGNORECASE)


@dataclass
class Container:
    """An element around blocks of text. ``place`` is a number for its tag and names and those around it."""

    tag: str
    parent: int
    place: int
    names: frozenset[str] = frozenset()
    holds: set[str] = field(default_factory=set)

    def has(self, words: set[str]) -> bool:
        return any(not words.isdisjoint(WORDS.findall(name)) for name in self.names if not QUALIFIERS.match(name))


@lru_cache(maxsize=10_000)
def names_of(attributes: str) -> frozenset[str]:
    """The class names, id and role in a tag."""
    return frozenset(n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split())


@lru_cache(maxsize=10_000)
def place_of(around: int, tag: str, names: frozenset[str]) -> int:
    return hash_text([str(around), tag, *sorted(names)])


def read_page(page: str) -> tuple[list[Container], list[tuple[int, str]]]:
    """The page's containers, outer ones first, and its blocks of cleaned text, each with its container's number.

    Elements that are never closed or never opened are tolerated. The time is linear in the page's length.
    """
    containers = [Container("body", -1, 0)]
    blocks: list[tuple[int, str]] = []
    stack, is_open = [0], Counter()
    pieces: list[str] = []
    at = 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((stack[-1], text))
        pieces.clear()

    def tell(what: str) -> None:
        # containers that know already have told those around them
        number = stack[-1]
        while number >= 0 and what not in containers[number].holds:
            containers[number].holds.add(what)
            number = containers[number].parent

    def close() -> str:
        tag = containers[stack.pop()].tag
        is_open[tag] -= 1
        return tag

    for match in MARKUP.finditer(page):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or match[1] or "").lower()
        if tag in CONTROLS and not match[2] and not HIDDEN.search(match[0]):
            tell("control")
        if match[3] is None:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag in NO_CONTAINERS:
            continue
        if match[2]:
            if is_open[tag]:
                while close() != tag:
                    pass
            continue
        while containers[stack[-1]].tag in LEAVES or containers[stack[-1]].tag in ENDS.get(tag, ()):
            close()
        parent = stack[-1]
        names = names_of(match[4]) if match[4] else frozenset()
        container = Container(tag, parent, place_of(containers[parent].place, tag, names), names)
        tell("structure" if tag in ("nav", "header", "footer", "aside", "h1") or names & CONTENT_NAMES else tag)
        stack.append(len(containers))
        is_open[tag] += 1
        containers.append(container)
    pieces.append(page[at:])
    end_block()
    return containers, blocks


def main_blocks_of(page: str) -> tuple[list[Container], list[tuple[int, str]]]:
    """The page's containers, and its blocks outside side containers: those of its articles, or else of its main element, or else all.

    How long a text is never matters. A side container around the page's first article only lays it out
    (or was left open), and so does a form without anything to fill in or with a page's parts in it.
    """
    containers, blocks = read_page(page)
    of_others = [False] * len(containers)
    lead = -1
    for number, c in enumerate(containers[1:], 1):
        of_others[number] = of_others[c.parent] or (c.has(OTHERS_WORDS) and not c.names & CONTENT_NAMES)
        if lead < 0 and c.tag in ("article", "main") and not of_others[number]:
            lead = number
    around, number = set(), lead
    while number > 0:
        around.add(number)
        number = containers[number].parent

    side, within = [False] * len(containers), [""] * len(containers)
    for number, c in enumerate(containers[1:], 1):
        within[number] = "article" if "article" in (c.tag, within[c.parent]) else within[c.parent] or ("main" if c.tag == "main" else "")
        own_name = c.names & CONTENT_NAMES or (lead > 0 and c.tag == containers[lead].tag and c.names == containers[lead].names)
        in_content = within[c.parent] or any(containers[c.parent].names & CONTENT_NAMES)
        if c.tag == "form":
            named = "control" in c.holds and "structure" not in c.holds
        else:
            named = c.tag in SIDE_TAGS or (not own_name and c.has(SIDE_WORDS)) or (not in_content and (c.tag == "header" or c.has({"header"})))
        side[number] = side[c.parent] or of_others[number] or (named and number not in around)
    blocks = [b for b in blocks if not side[b[0]]]
    for element in ("article", "main"):
        if inside := [b for b in blocks if within[b[0]] == element]:
            return containers, inside
    return containers, blocks


def tokens_of(containers: list[Container], blocks: list[tuple[int, str]]) -> list[int]:
    """A number for each block: its place, its text and how often both came before on the page."""
    seen: Counter[tuple[int, str]] = Counter()
    tokens = []
    for number, text in blocks:
        block = containers[number].place, text
        seen[block] += 1
        tokens.append(hash_text([str(block[0]), text, str(seen[block])]))
    return tokens


def places_of(containers: list[Container], blocks: list[tuple[int, str]]) -> set[int]:
    """The places of all containers around the blocks."""
    known: set[int] = set()
    for number, _ in blocks:
        while number >= 0 and number not in known:
            known.add(number)
            number = containers[number].parent
    return {containers[number].place for number in known}


def _template_texts(pages: DataFrame, least_share: float) -> DataFrame:
    """The template blocks of each host: ``host``, ``template`` (array of tokens)."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                containers, blocks = main_blocks_of(page or "")
                if blocks:
                    found = tokens_of(containers, blocks)
                    content = hash_text([str(t) for t in found])
                    rows += [(host, token, True, content) for token in found]
                    rows += [(host, place, False, content) for place in places_of(containers, blocks)]
            yield pd.DataFrame(rows, columns=["host", "token", "is_text", "content"])

    seen = pages.mapInPandas(tokens, "host string, token long, is_text boolean, content long")
    # the sum of hashed contents stands for the vector of pages with the token; copies of a page count once
    vectors = (
        seen.withColumn("content", F.xxhash64("content").cast("decimal(20,0)"))
        .groupBy("host", "token", "is_text")
        .agg(F.sum_distinct("content").alias("vector"), F.count_distinct("content").alias("pages"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    # a host has few tokens that so many of its pages share, so its classes fit into a task
    frequent = (
        vectors.join(vectors.groupBy("host").agg(F.max("pages").alias("most")), "host")
        .where(F.col("pages") >= least_share * F.col("most"))
        .withColumn("members", F.count("*").over(Window.partitionBy("host", "vector")))
    )
    return frequent.where("is_text and members > 1").groupBy("host").agg(F.collect_list("token").alias("template"))


def hash_text(texts: list[str]) -> int:
    """A number for a list of texts that is the same in every process."""
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=7).digest(), "big")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", least_share: float = 0.3) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks. Text that at least ``least_share`` of a host's pages repeat is left out, unless
    a page has no other. A null or empty page gives an empty text. Hosts with one or two different
    pages show no template, so only menus, notices and other side containers are left out there.
    """
    source = pages.select(F.col(key), F.col(url), F.col(page), host_of(F.col(url)).alias("host"))
    template = materialised(_template_texts(source.select("host", F.col(page).alias("html")), least_share))
    if (template.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_BLOCKS:
        joined = source.join(F.broadcast(template), "host", "left")
    else:
        crowded = crowded_keys(source.select("host"), ["host"])
        joined = dealt_out(source, crowded).join(repeated(template, crowded), ["host", "part"], "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for value, repeated in zip(batch[page], batch["template"], strict=True):
                containers, blocks = main_blocks_of(value or "")
                known = set() if repeated is None else set(repeated)
                own = [text for (_, text), token in zip(blocks, tokens_of(containers, blocks), strict=True) if token not in known] if known else []
                texts.append("\n".join(own or [text for _, text in blocks]))
            yield pd.DataFrame({key: batch[key], url: batch[url], "text": texts, "n_chars": [len(t) for t in texts]})

    schema = source.select(key, url).schema.add("text", "string").add("n_chars", "long")
    return joined.select(key, url, page, "template").mapInPandas(extract, schema)
