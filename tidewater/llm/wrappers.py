"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of structural tags and text blocks.  The streams of a
host's pages are aligned one after the other into a wrapper, a regular expression
without unions: stretches that recur inside a page become repeated groups,
stretches that some pages lack become optional groups, and text blocks become
slots.  Every page of the host is then matched with the wrapper, and each slot is judged
by what all pages hold there.  A slot inside an article or main element is article text,
unless most of its blocks lie in a menu, header, footer, sidebar, notice, advert, form or
comment section.  On pages without such a slot, the other slots count, except for links
and for texts that most pages of the host repeat in the same slot.

The wrapper is aligned from the most frequent layouts of a host.  The layouts that it does
not match are dealt into groups, and each group is treated as a host of its own, so every
layout takes part in a wrapper however many a host has.  Should a page still match none,
it is judged by its own stream, and its texts are compared with those of the
host's other pages of that kind.

Defined results: a null or textless page gives an empty text; a null url forms a host of
its own; repeated rows get equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import html as entities
import json
import zlib
from collections import defaultdict
from difflib import SequenceMatcher

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import map_arrow
from tidewater.session import stash

_TOKEN = regex.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/a-z][^>]*>
    |(?P<text>[^<]+|<)""",
    regex.I | regex.S | regex.X,
)
_NAMED = regex.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", regex.I)
_INLINE = set(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img br td th input meta link".split()
)
_SPACED = {"br", "td", "th", "img"}
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "option", "hr"}  # their end tags may be missing, so they are ignored
_SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header login menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_MAIN = {"article", "main"}
OTHER = -1  # the slot of all texts on pages that their wrapper does not match


def read_page(page: str) -> tuple[list[str], list[tuple[str, bool]]]:
    """The stream of a page and its text blocks, each with whether it is all link.

    The stream holds ``#`` for a text block, ``name`` or ``/name`` for a structural tag,
    and ``name!`` for an element whose class, id or role names a side matter.
    """
    stream, blocks, pieces, linked, links = [], [], [], 0, 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                stream.append("#")
                blocks.append((text, 2 * linked > len(text)))
            pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            text = entities.unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0
        elif name := token["name"]:
            name, closing = name.lower(), bool(token["close"])
            if name == "a":
                links = 0 if closing else 1
            side = not closing and any(
                word in _SIDE_WORDS
                for found in _NAMED.findall(token["attributes"])
                for word in regex.split(r"[^a-z]+", "".join(found).lower())
            )
            if name in _INLINE and not side:
                if name in _SPACED:
                    pieces.append(" ")
                continue
            finish()
            if not (closing and name in _OPEN_ENDED):
                stream.append(("/" if closing else "") + name + ("!" if side else ""))
    finish()
    return stream, blocks


def judge(stream: list[str]) -> list[tuple[bool, bool]]:
    """For each text block: whether it lies in side matter, and in an article or main element."""
    out, open_ = [], []
    for symbol in stream:
        if symbol == "#":
            main = max((i for i, (name, _) in enumerate(open_) if name in _MAIN), default=-1)
            # An article's own header is part of it; a page's header is not.
            side = any(s and not (name == "header" and 0 <= main < i) for i, (name, s) in enumerate(open_))
            out.append((side, main >= 0))
        elif symbol[0] == "/":
            at = max((i for i, (name, _) in enumerate(open_) if name == symbol[1:]), default=-1)
            if at >= 0:
                del open_[at:]
        elif symbol.rstrip("!") not in _OPEN_ENDED:
            name = symbol.rstrip("!")
            open_.append((name, symbol != name or name in _SIDE_TAGS))
    return out


def shorten(stream: list[str], longest: int = 8) -> list[str]:
    """The layout of a stream: stretches that recur more than twice in a row are cut to two."""
    for size in range(1, longest + 1):
        out: list[str] = []
        for symbol in stream:
            out.append(symbol)
            if len(out) >= 3 * size and symbol == out[-1 - size] and out[-2 * size :] == out[-3 * size : -size]:
                del out[-size:]
        stream = out
    return stream


def _repeats(stream: list, longest: int = 8) -> set[tuple]:
    """Stretches that occur twice or more in a row."""
    found = set()
    for size in range(1, longest + 1):
        run = 0
        for i in range(len(stream) - size):
            run = run + 1 if stream[i] == stream[i + size] else 0
            if run == size:
                found.add(tuple(stream[i + 1 - size : i + 1]))
                run = 0
    return found


def _fold(stream: list[str], units: list[tuple]) -> list:
    """The stream with every run of a repeating stretch, single ones included, as one item."""
    out, i = [], 0
    while i < len(stream):
        for unit in units:
            end = i
            while tuple(stream[end : end + len(unit)]) == unit:
                end += len(unit)
            if end > i:
                out.append(unit)
                i = end
                break
        else:
            out.append(stream[i])
            i += 1
    return out


def infer_wrapper(streams: list[list[str]]) -> list[tuple[object, bool]]:
    """Align streams into (item, optional) pairs; an item is a symbol or a repeated stretch."""
    # Of rotations of one stretch, such as "p #" and "# p", keep those that start with a tag.
    found = [u for u in set().union(*map(_repeats, streams)) if u[0] != "#"]
    # A stretch that itself repeats a shorter one is no new stretch.
    whole = [u for u in found if not any(len(u) % n == 0 and u[:n] * (len(u) // n) == u for n in range(1, len(u)))]
    units = sorted(whole, key=lambda u: (len(u), u))
    wrapper: list[tuple[object, bool]] = []
    for number, stream in enumerate(streams):
        items = _fold(stream, units)
        if not number:
            wrapper = [(item, False) for item in items]
            continue
        merged = []
        steps = SequenceMatcher(None, [item for item, _ in wrapper], items, autojunk=False).get_opcodes()
        for kind, a, b, c, d in steps:
            if kind == "equal":
                merged += wrapper[a:b]
            else:
                merged += [(item, True) for item, _ in wrapper[a:b]] + [(item, True) for item in items[c:d]]
        wrapper = merged
    return wrapper


class Wrapper:
    """Matches streams with (item, optional) pairs and tells which slot each text block fills."""

    def __init__(self, items: list):
        self.items = []
        slot = 0
        for item, optional in items:
            unit = [item] if isinstance(item, str) else list(item)
            self.items.append((unit, not isinstance(item, str), optional, slot))
            slot += unit.count("#")

    def slots(self, stream: list[str]) -> list[int] | None:
        """The slot of each text block; None if the wrapper does not match the stream."""
        places: dict[str, int] = defaultdict(int)  # bit i: the symbol stands at place i
        for i, symbol in enumerate(stream):
            places[symbol] |= 1 << i
        reached = [1]  # bit i: the items so far can end before place i
        for unit, repeated, optional, _ in self.items:
            now, ends = reached[-1], 0
            while now:
                for symbol in unit:
                    now = (now & places.get(symbol, 0)) << 1
                now &= ~ends
                ends |= now
                if not repeated:
                    break
            reached.append(ends | reached[-1] if optional else ends)
        end = len(stream)
        if not reached[-1] >> end & 1:
            return None
        found: list[int] = []
        for (unit, repeated, _, slot), before in zip(reversed(self.items), reversed(reached[:-1])):
            # Going back, an item takes as many repeats as the items before it allow.
            start, at = end, end
            while at >= len(unit) and stream[at - len(unit) : at] == unit:
                at -= len(unit)
                start = at if before >> at & 1 else start
                if not repeated:
                    break
            texts = unit.count("#")
            found += list(range(slot + texts - 1, slot - 1, -1)) * ((end - start) // len(unit))
            end = start
        return found[::-1]


class Extractor:
    """Takes the article text out of the pages of one host."""

    def __init__(self, host: str | None):
        known = json.loads(host) if host else {}
        self.wrapper = Wrapper(known.get("wrapper", []))
        self.article, self.open = set(known.get("article", [])), set(known.get("open", []))
        self.fixed = {(slot, text) for slot, text in known.get("fixed", [])}

    def text(self, page: str) -> str:
        stream, blocks = read_page(page)
        slots = self.wrapper.slots(stream)
        if slots is None:
            places = judge(stream)
            slots = [OTHER] * len(blocks)
            article = [main and not side for side, main in places]
            rest = [not side and not link for (side, _), (_, link) in zip(places, blocks)]
        else:
            article, rest = [s in self.article for s in slots], [s in self.open for s in slots]
        if not any(article):
            article = [
                free and not (self.fixed and (slot, zlib.crc32(text.encode())) in self.fixed)
                for free, slot, (text, _) in zip(rest, slots, blocks)
            ]
        return "\n".join(text for (text, _), keep in zip(blocks, article) if keep)


def host_of(url: str = "url"):
    """The lower-case host of a url without port, empty for a null or malformed one."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))


def outline_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, source, stream, layout, blocks, page) of every page, without its texts; source is the html's hash.

    A block is the checksum of a text and whether it is all link.  ``page`` is the checksum of the
    three longest texts, so that copies of a page under several urls count as one.
    """

    def outline(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for page in batch.column(1).to_pylist():
            stream, blocks = read_page(page or "")
            marks = [(zlib.crc32(text.encode()), link) for text, link in blocks]
            longest = sorted(range(len(blocks)), key=lambda i: -len(blocks[i][0]))[:3]
            name = zlib.crc32(json.dumps([marks[i][0] for i in longest]).encode())
            rows.append(("\n".join(stream), "\n".join(shorten(stream)), json.dumps(marks), name))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()])]
        names = ["host", "source", "stream", "layout", "blocks", "page"]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names)

    schema = "host string, source bigint, stream string, layout string, blocks string, page bigint"
    return map_arrow(pages.select(host_of(url).alias("host"), html, F.xxhash64(html).alias("source")), outline, schema)


def _align(ranked: DataFrame) -> DataFrame:
    """(host, wrapper), aligned from the layouts of each host in the order of their rank ``n``."""

    def infer(batch: pa.RecordBatch) -> pa.RecordBatch:
        wrappers = []
        for found in batch.column(1).to_pylist():
            ranked = [entry["layout"] for entry in sorted(found, key=lambda entry: entry["n"])]
            wrappers.append(json.dumps(infer_wrapper([layout.split("\n") for layout in ranked if layout])))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(wrappers, pa.string())], ["host", "wrapper"])

    grouped = ranked.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("n", "layout"))))
    return map_arrow(grouped, infer, "host string, wrapper string")


def _unmatched(layouts: DataFrame) -> DataFrame:
    """(host, layout) of the layouts that the ``wrapper`` beside them does not match."""

    def test(batch: pa.RecordBatch) -> pa.RecordBatch:
        matchers: dict[str, Wrapper] = {}
        missed = []
        for layout, wrapper in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if wrapper not in matchers:
                matchers[wrapper] = Wrapper(json.loads(wrapper))
            missed.append(bool(layout) and matchers[wrapper].slots(layout.split("\n")) is None)
        return batch.select(["host", "layout"]).filter(pa.array(missed, pa.bool_()))

    return map_arrow(layouts.select("host", "layout", "wrapper"), test, "host string, layout string")


def host_wrappers(outlines: DataFrame, layouts: int = 40) -> tuple[DataFrame, DataFrame]:
    """(host, wrapper) for all layouts, and (host, layout, part) of those that have a wrapper of their own.

    The first wrapper of a host is aligned from its ``layouts`` most frequent layouts.  Those it
    does not match are dealt into parts of about that many; a part's wrapper has the part's name as its host.
    """
    order = Window.partitionBy("host").orderBy(F.desc("pages"), "layout")
    counts = stash(outlines.groupBy("host", "layout").agg(F.count("*").alias("pages")), "layouts")
    frequent = stash(counts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= layouts), "frequent-layouts")
    first = stash(_align(frequent), "wrappers")
    others = counts.join(frequent, ["host", "layout"], "left_anti").join(first, "host")
    missed = stash(_unmatched(others), "unmatched-layouts")
    parts = F.ceil(F.col("missed") / F.lit(layouts))
    # No host has a slash in its name.
    name = F.concat_ws("/", "host", F.pmod(F.xxhash64("layout"), parts).cast("string"))
    dealt = missed.join(missed.groupBy("host").agg(F.count("*").alias("missed")), "host").select("host", "layout", name.alias("part"))
    ranked = dealt.join(counts, ["host", "layout"]).select(F.col("part").alias("host"), F.col("pages").alias("n"), "layout")
    return first.unionAll(_align(ranked.withColumn("n", -F.col("n")))), dealt


def judge_slots(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(host, known): each host's wrapper, its article slots, its other open slots and its fixed texts, as JSON.

    All pages count.  A text is fixed if it fills its slot on at least three pages and on more than half of those
    that have the slot, so a slot has few fixed texts however many pages there are.
    """

    def fill(batch: pa.RecordBatch) -> pa.RecordBatch:
        matchers: dict[str, Wrapper] = {}
        slots: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        texts = set()
        for host, stream, blocks, page, wrapper in zip(*(column.to_pylist() for column in batch.columns)):
            if wrapper not in matchers:
                matchers[wrapper] = Wrapper(json.loads(wrapper))
            symbols = stream.split("\n") if stream else []
            places, marks = judge(symbols), json.loads(blocks)
            found = matchers[wrapper].slots(symbols) or [OTHER] * len(marks)
            plain = not any(main and not side for side, main in places)
            for slot, (side, main), (text, link) in zip(found, places, marks):
                sums = slots[host, slot]
                sums[0] += 1
                sums[1] += main and not side
                sums[2] += not side and not link
                if plain and not side:
                    texts.add((host, slot, text, page))
        rows = [(*key, None, None, *sums) for key, sums in slots.items()] + [(*key, 0, 0, 0) for key in texts]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.string()] + [pa.int64()] * 6)]
        return pa.RecordBatch.from_arrays(columns, names) if rows else None

    names = ["host", "slot", "text", "page", "blocks", "article", "open"]
    rows = outlines.join(wrappers, "host").select("host", "stream", "blocks", "page", "wrapper")
    filled = stash(map_arrow(rows, fill, "host string, " + ", ".join(f"{name} bigint" for name in names[1:])), "page-slots")
    sums = filled.where("page is null").groupBy("host", "slot").agg(*(F.sum(c).alias(c) for c in names[4:]))
    slots = sums.where(F.col("slot") != OTHER).groupBy("host").agg(
        F.collect_list(F.when(F.col("article") * 2 > F.col("blocks"), F.col("slot"))).alias("article"),
        F.collect_list(F.when(F.col("open") * 2 > F.col("blocks"), F.col("slot"))).alias("open"),
    )
    seen = filled.where("page is not null").select("host", "slot", "text", "page").distinct()
    pages = seen.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count("*").alias("pages"))
    same = seen.groupBy("host", "slot", "text").agg(F.count("*").alias("n")).where("n >= 3")
    fixed = same.join(pages, ["host", "slot"]).where("2 * n > pages")
    fixed = fixed.groupBy("host").agg(F.collect_list(F.array("slot", "text")).alias("fixed"))
    known = wrappers.join(slots, "host", "left").join(fixed, "host", "left")
    parts = F.to_json(F.struct(*(F.coalesce(c, F.array()).alias(c) for c in ("article", "open")), F.coalesce("fixed", F.array()).alias("fixed")))
    return known.select("host", F.concat(F.lit('{"wrapper": '), "wrapper", F.lit(", "), F.substring(parts, 2, 1 << 30)).alias("known"))


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the ``keep`` columns (default: all but the html)."""
    kept = [c for c in keep or pages.columns if c not in ("text", "n_chars", *([] if keep else [html]))]
    outlines = stash(outline_pages(pages, url, html), "page-outlines")
    # Stored, the true sizes are known: Spark broadcasts these tables only if they are small.
    wrappers, parts = (stash(table, "wrappers") for table in host_wrappers(outlines))
    placed = outlines.join(parts, ["host", "layout"], "left")
    hosts = stash(judge_slots(placed.withColumn("host", F.coalesce("part", "host")), wrappers), "hosts")
    moved = stash(placed.where("part is not null").groupBy("host", "source").agg(F.min("part").alias("part")), "page-parts")
    rows = pages.select(*kept, host_of(url).alias("_host"), F.col(html).alias("_html"))
    found = (rows["_host"] == moved["host"]) & (F.xxhash64("_html") == moved["source"])
    rows = rows.join(moved, found, "left").select(*(rows[c] for c in kept), "_html", F.coalesce(moved["part"], rows["_host"]).alias("_host"))
    rows = rows.join(hosts, rows["_host"] == hosts["host"], "left").select(*(rows[c] for c in kept), "_html", "known")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        extractors: dict[str | None, Extractor] = {}
        texts = []
        for page, host in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist()):
            if host not in extractors:
                extractors[host] = Extractor(host)
            texts.append(extractors[host].text(page or ""))
        columns = [*batch.columns[:-2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-2])
    return map_arrow(rows, run, f"{fields}text string, n_chars bigint")
