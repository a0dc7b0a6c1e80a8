"""Main text of web pages, without what a site repeats around it.

Every element that can hold a template part gets a hash of its whole subtree.
Subtrees that recur on several pages of a host are its template and go, as do
menus, adverts, forms and the like, which are known by tag, role or class.

The first pass over the pages gives only hashes, from which Spark counts the
subtrees of each host. The second one writes the texts, so that these are
neither stored nor shuffled on the way.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.simhash import signed
from tillroll.llm.texts import map_texts
from tillroll.session import materialize

#: A subtree belongs to a host's template from so many different texts on, however large the host.
MIN_PAGES = 5

_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_TAG_END = re.compile(r"""[>"']""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title".split())
_BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
_CONTAINERS = frozenset("aside details div dl figure footer form header nav ol section table ul".split())
#: Containers that articles use too. They are template only between the same neighbours.
_LISTS = frozenset("dl figure ol table ul".split())
_DROPPED = frozenset("""aside audio button canvas dialog embed fieldset footer form head iframe input menu nav noscript
    object script select style svg template textarea title video""".split())
_DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search toolbar".split())
#: Whole classes and ids.
_DROPPED_NAMES = frozenset("""ad ads advert advertisement adverts ad-banner ad-container banner breadcrumb breadcrumbs
    comment comments comment-list comments-area consent cookie cookies cookie-banner cookie-consent cookie-notice disqus
    disqus_thread footer site-footer page-footer login menu main-menu nav-menu modal nav navbar navigation main-navigation
    site-navigation post-navigation newsletter newsletter-signup notice pager pagination popup promo promotion related
    related-posts related-articles share share-buttons sharing social social-links social-share sidebar signup sponsor
    sponsored subscribe toolbar widget widget-area""".split())
#: Elements that end an open element of the same group.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_SCOPES = {"li": ("ul", "ol"), "tr": ("table",), "td": ("table",), "th": ("table",), "dt": ("dl",), "dd": ("dl",)}


class Element:
    """An element with its children (texts and elements) and the hash of its subtree."""

    __slots__ = ("tag", "notes", "children", "hash")

    def __init__(self, tag: str, notes: str):
        self.tag, self.notes, self.children, self.hash = tag, notes, [], 0

    def close(self) -> None:
        parts = [self.tag, *(c if isinstance(c, str) else f"\0{c.hash:x}" for c in self.children)]
        self.hash = xxhash.xxh64_intdigest("\1".join(parts).encode("utf-8", "surrogatepass"))


class Marks:
    """The tags of a page, found in one pass."""

    def __init__(self, page: str):
        self.page, self.quotes = page, True

    def _end(self, at: int) -> int:
        """Where the tag that holds ``at`` ends: the next > outside quotes, or -1."""
        start = at
        while self.quotes and (found := _TAG_END.search(self.page, at)):
            if found[0] == ">":
                return found.start()
            close = self.page.find(found[0], found.end())
            if close < 0:
                break
            at = close + 1
        # A quote stays open to the end of the page, so none counts from here on.
        self.quotes = False
        return self.page.find(">", start)

    def __iter__(self):
        """(start, end, closing, tag, notes) of each tag; comments and the like have no tag."""
        page, at = self.page, 0
        while (start := page.find("<", at)) >= 0:
            at = start + 1
            if page.startswith("!--", at):
                end = page.find("-->", at + 3)
                at = len(page) if end < 0 else end + 3
                yield start, at, False, "", ""
            elif page.startswith(("!", "?"), at):
                end = page.find(">", at)
                at = len(page) if end < 0 else end + 1
                yield start, at, False, "", ""
            elif tag := _TAG.match(page, at):
                end = self._end(tag.end())
                if end < 0:
                    return
                at = end + 1
                name = tag[2].lower()
                yield start, at, bool(tag[1]), name, page[tag.end():end]
                if name in _RAW and not tag[1]:
                    close = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                    start, at = at, close.end() if close else len(page)
                    yield start, at, False, "", ""


def parse(page: str) -> Element:
    """The tree of a page. Tags left open end where a browser would end them."""
    root = Element("html", "")
    stack, at = [root], 0
    # Depths of the open elements by tag, and of those that are blocks.
    depths: defaultdict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []
    innermost = lambda tags: max((depths[t][-1] for t in tags if depths[t]), default=0)

    def end(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            depths[element.tag].pop()
            if element.tag in _BLOCKS:
                blocks.pop()
            element.close()

    def write(text: str) -> None:
        if text:
            stack[-1].children.append(html.unescape(text))

    for start, after, closing, tag, notes in Marks(page):
        write(page[at:start])
        at = after
        if not tag:
            continue
        if closing:
            if depths[tag]:
                end(depths[tag][-1])
            continue
        if tag in _BLOCKS and blocks and stack[blocks[-1]].tag == "p":
            end(blocks[-1])
        if tag in _ENDS and (depth := innermost(_ENDS[tag])) > innermost(_SCOPES.get(tag, ())):
            end(depth)
        element = Element(tag, notes)
        stack[-1].children.append(element)
        if tag not in _RAW and tag not in _VOID and not notes.endswith("/"):
            depths[tag].append(len(stack))
            if tag in _BLOCKS:
                blocks.append(len(stack))
            stack.append(element)
    write(page[at:])
    while len(stack) > 1:
        end(len(stack) - 1)
    root.close()
    return root


def attributes(element: Element) -> dict[str, str]:
    """The attributes of an element by lower-case name; of a repeated one the first."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(element.notes):
        found.setdefault(name.lower(), html.unescape(value.strip("\"'")).lower())
    return found


def is_aside(element: Element, in_article: bool) -> bool:
    """Whether an element is no main text by its tag or role, or is hidden."""
    if element.tag in _DROPPED or element.tag == "header" and not in_article:
        return True
    if "=" not in element.notes and "hidden" not in element.notes.lower():
        return False
    found = attributes(element)
    return ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role") in _DROPPED_ROLES
            or "display:none" in found.get("style", "").replace(" ", ""))


def is_named_aside(element: Element) -> bool:
    """Whether one of an element's classes, or its id, is the name of a part that is no main text."""
    if element.tag in ("html", "body") or "=" not in element.notes:
        return False
    found = attributes(element)
    return not _DROPPED_NAMES.isdisjoint([*found.get("class", "").split(), found.get("id", "").strip()])


def article_holders(root: Element) -> set[int]:
    """Elements whose class and id do not count, as the article is in them.

    An article outside all named asides needs none: then those inside are
    comments, teasers and the like.
    """
    held: dict[str, set[int]] = {"article": set(), "main": set()}
    free = set()
    left: list[tuple[Element, tuple, bool]] = [(root, (), False)]
    while left:
        element, path, aside = left.pop()
        if element is not root and is_aside(element, True):
            continue
        aside = aside or is_named_aside(element)
        path = (element, path)
        if element.tag in held:
            if not aside:
                free.add(element.tag)
            up = path
            while up and id(up[0]) not in held[element.tag]:
                held[element.tag].add(id(up[0]))
                up = up[1]
        left.extend((c, path, aside) for c in element.children if not isinstance(c, str))
    return set().union(*(ids for tag, ids in held.items() if tag not in free))


def _neighbour(siblings: list, at: int, step: int) -> str:
    """What stands beside a child, blanks apart."""
    for place in (at + step, at + 2 * step):
        if not 0 <= place < len(siblings):
            break
        sign = siblings[place].strip() if isinstance(siblings[place], str) else f"\0{siblings[place].hash:x}"
        if sign:
            return sign
    return ""


def _key(siblings: list, at: int) -> int:
    """What a container is counted by: its subtree, with the neighbours of a list."""
    child = siblings[at]
    if child.tag not in _LISTS:
        return child.hash
    around = f"{_neighbour(siblings, at, -1)}\1{child.hash:x}\1{_neighbour(siblings, at, 1)}"
    return xxhash.xxh64_intdigest(around.encode("utf-8", "surrogatepass"))


def read_page(page: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """The text of the article, or of the whole page if it marks none, one line per block.

    Containers whose key is in ``template`` are passed over. The keys of the
    others come back too, but for those that hold over half of the text.
    """
    root = parse(page)
    holders = article_holders(root)
    gone = lambda element, inside: is_aside(element, inside) or id(element) not in holders and is_named_aside(element)
    found: list[Element] = []
    left = [root]
    while left:
        element = left.pop()
        if element.tag in ("article", "main") and not gone(element, True):
            found.append(element)
        elif element is root or not gone(element, False):
            left.extend(c for c in reversed(element.children) if not isinstance(c, str))
    in_article = bool(found)
    lines: list[str] = []
    words: list[str] = []
    length = 0
    held: dict[int, int] = {}

    def end_block() -> None:
        nonlocal length
        if line := " ".join("".join(words).split()):
            lines.append(line)
            length += len(line)
        words.clear()

    tops = found or [root]
    # Elements to enter, with their key if they are containers; and ends of blocks, with where their text began.
    steps: list = [(top, None) for top in reversed(tops)]
    while steps:
        step, key = steps.pop()
        if isinstance(step, str):
            words.append(step)
            continue
        if isinstance(step, int):
            end_block()
            if key is not None:
                held[key] = max(held.get(key, 0), length - step)
            continue
        if step.tag in _BLOCKS:
            end_block()
            steps.append((length, key))
        elif step.tag in ("br", "td", "th"):
            words.append(" ")
        inner = []
        for at, child in enumerate(step.children):
            if isinstance(child, str):
                inner.append((child, None))
            elif not gone(child, in_article):
                own = _key(step.children, at) if child.tag in _CONTAINERS else None
                if own is None or own not in template:
                    inner.append((child, own))
        steps.extend(reversed(inner))
    end_block()
    return "\n".join(lines), {key for key, size in held.items() if 0 < 2 * size <= length}


def main_text(page: str) -> str:
    """The main text of a page as far as the page alone shows it."""
    return read_page(page)[0]


def template_parts(subtrees: DataFrame) -> DataFrame:
    """(page, template): the subtrees of each page that are in texts of its host which differ.

    ``subtrees`` has page, host, digest (of the page's text) and the array
    subtrees. Pages of one text count once, however many there are.
    """
    each = materialize(subtrees.select("page", "host", "digest", F.explode("subtrees").alias("subtree")), "subtrees")
    recurring = each.select("host", "subtree", "digest").distinct().groupBy("host", "subtree").agg(
        F.count("*").alias("texts")).where(F.col("texts") >= MIN_PAGES)
    return each.join(recurring, ["host", "subtree"], "left_semi").groupBy("page").agg(
        F.array_join(F.collect_set("subtree"), ",").alias("template"))


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, the main text of every page and its length in code points.

    ``pages`` needs url and html. A null page has an empty text; pages without
    a url count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    # Equal pages of a host have the same template.
    page = F.struct(F.xxhash64(host, "html"), F.xxhash64(F.lit(1), "html", host)).alias("page")

    def prepare_keys():
        def keys(texts: list[bytes]) -> list[tuple]:
            found = []
            for data in texts:
                text, subtrees = read_page(data.decode())
                found.append((signed(xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))), [signed(k) for k in subtrees]))
            return found
        return keys

    def prepare_texts():
        def read(jobs: list[bytes]) -> list[tuple]:
            found = []
            for job in jobs:
                template, _, data = job.partition(b"\n")
                keys = frozenset(int(k) % (1 << 64) for k in template.split(b",") if k)
                found.append((read_page(data.decode(), keys)[0],))
            return found
        return read

    subtrees = map_texts(pages.select("html", host.alias("host"), page), "html", prepare_keys,
                         [("digest", "bigint"), ("subtrees", "array<bigint>")], keep=("page", "host"))
    joined = pages.select(F.struct(*keep).alias("kept"), "html", page).join(template_parts(subtrees), "page", "left")
    job = F.concat(F.coalesce("template", F.lit("")).cast("binary"), F.lit(b"\n"),
                   F.coalesce("html", F.lit("")).cast("binary")).alias("job")
    return map_texts(joined.select("kept", job), "job", prepare_texts, [("text", "string")], keep=("kept",)).select(
        "kept.*", "text", F.length("text").cast("bigint").alias("n_chars"))


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
