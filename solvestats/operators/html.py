"""Small HTML reading helpers used inside Arrow batch functions on executors.

Spark's XPath functions need well-formed XML, which stored pages are not, so
pages are read with the standard library's ``html.parser`` into a minimal
tree.  Only raw strings leave this module; every typing and cleaning rule is
applied afterwards in Spark expressions.

Tree rules follow common lenient HTML parsing: void elements never hold
children, an end tag closes the most recent open element of that name (an
unmatched end tag is ignored), and elements left open by a truncated page are
closed at the end.  Entities are decoded in text and attribute values.

Pages of plain markup alone (lower-case tags, quoted attributes) are split into
tags by one regular expression, several times faster; the tree is the same.
Most of a profile page is its table of resolutions.  Its first rows, as long as
they have the site's usual form, are read without a tree, which holds the rest.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendants (elements and texts), document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack.extend(node.children[::-1])

    def elements(self, tag: str | None = None):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if tag is None or node.tag == tag:
                    yield node
                stack.extend(node.children[::-1])

    def texts(self):
        for node in self.iter():
            if isinstance(node, str):
                yield node

    def text(self) -> str:
        """All descendant text concatenated."""
        return "".join(self.texts())

    def stripped_text(self, sep: str = "") -> str:
        """Descendant text nodes each stripped, empty ones dropped, joined by ``sep``."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0].strip()
        return sep.join(s for s in (t.strip() for t in self.texts()) if s)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # A bare "<" arrives as a piece of its own; it belongs to the text around it.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        elif data:
            children.append(data)


_START = r"(?:<!DOCTYPE html>)?[^<]*"
_ATTRIBUTES = r"(?: [a-z][a-z0-9-]*=\"[^\"<>]*\")*"
# A tag and the text after it.
_TAG = rf"<(?:/([a-z][a-z0-9]*)|([a-z][a-z0-9]*)({_ATTRIBUTES}) ?(/?))>([^<]*)"
_TAGS = re.compile(_TAG)
_PLAIN_PAGE = re.compile(rf"{_START}(?:{re.sub(r'[(](?![?])', '(?:', _TAG)})*+")
_PLAIN_START = re.compile(_START)
_ATTRIBUTE = re.compile(r'([a-z0-9-]+)="([^"]*)"')
# Elements whose content is not read as markup, unless it is text alone.
_RAW_CONTENT = re.compile(
    r"<(?:script|style|textarea|iframe|noembed|noframes|noscript|xmp|plaintext)\b|<title\b(?![^<>]*>[^<]*</title>)")


def _parse_plain(html: str) -> Element:
    """The tree of a page that ``_PLAIN_PAGE`` matches as a whole."""
    root = Element("#document", {})
    stack, children = [root], root.children
    start = _PLAIN_START.match(html).end()
    text = html[:start].removeprefix("<!DOCTYPE html>")
    if text:
        children.append(unescape(text))
    for end, tag, attributes, single, text in _TAGS.findall(html, start):
        if tag:
            attrs = {k: unescape(v) for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
            el = Element(tag, attrs)
            children.append(el)
            if not single and tag not in VOID_TAGS:
                stack.append(el)
                children = el.children
        else:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == end:
                    del stack[i:]
                    children = stack[-1].children
                    break
        if text:
            if "&" in text:
                text = unescape(text)
            if children and isinstance(children[-1], str):
                children[-1] += text
            else:
                children.append(text)
    return root


def _is_plain(html: str) -> bool:
    return bool(_PLAIN_PAGE.fullmatch(html)) and not _RAW_CONTENT.search(html)


def parse(html: str | None) -> Element:
    """Parse a page into a tree; unparseable input gives what was read so far."""
    if html and _is_plain(html):
        return _parse_plain(html)
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


def has_classes(el: Element, *names: str) -> bool:
    cls = el.classes()
    return all(n in cls for n in names)


def find_first(root: Element, tag: str, pred=lambda e: True) -> Element | None:
    return next((e for e in root.elements(tag) if pred(e)), None)


def descendants_within(root: Element, chain: list) -> list[Element]:
    """Elements matching a descendant selector chain, each once, document order.

    ``chain`` is a list of predicates; the last must hold for the result and
    each earlier one for some ancestor, in order (like ``div.a table.b tr``).
    """
    out: list[Element] = []
    last = len(chain) - 1
    stack = [(root, 0)]
    while stack:
        node, depth = stack.pop()
        nxt, holds = [], chain[depth]
        for child in node.children:
            if not isinstance(child, Element):
                continue
            d = depth
            if holds(child):
                if d < last:
                    d += 1
                else:
                    out.append(child)
            if child.children:
                nxt.append((child, d))
        nxt.reverse()
        stack.extend(nxt)
    return out


def next_element_after_text(root: Element, text: str, tag: str, cls: str) -> Element | None:
    """First ``tag.cls`` element after the first text node exactly equal to ``text``."""
    seen = False
    for node in root.iter():
        if not seen:
            seen = isinstance(node, str) and node == text
        elif isinstance(node, Element) and node.tag == tag and cls in node.classes():
            return node
    return None


# ---- per-page readers ---------------------------------------------------------


def read_listing(html: str | None) -> dict:
    """Raw pieces of a members listing page.

    ``options``: (value, text) of options inside ``select#country``;
    ``pagination_hrefs``: hrefs of links inside ``ul.pagination``;
    ``rows``: (pos, name, href, score_raw) of member rows of the first
    ``table#users_table`` after its first row, for rows with 2+ cells whose
    second cell has a link; the score is the text of the third.
    """
    root = parse(html)
    options = []
    for sel in root.elements("select"):
        if sel.attrs.get("id") == "country":
            for opt in sel.elements("option"):
                options.append({"value": opt.attrs.get("value"), "text": opt.stripped_text(" ")})
    hrefs = [
        a.attrs["href"]
        for a in descendants_within(
            root,
            [lambda e: e.tag == "ul" and "pagination" in e.classes(), lambda e: e.tag == "a"],
        )
        if "href" in a.attrs
    ]
    rows = []
    table = find_first(root, "table", lambda e: e.attrs.get("id") == "users_table")
    if table is not None:
        for pos, tr in enumerate(list(table.elements("tr"))[1:], start=1):
            cells = list(tr.elements("td"))
            if len(cells) < 2:
                continue
            link = find_first(cells[1], "a", lambda e: "href" in e.attrs)
            if link is None:
                continue
            score = cells[2].stripped_text("") if len(cells) > 2 else None
            rows.append({"pos": pos, "name": cells[1].stripped_text(""), "href": link.attrs["href"], "score_raw": score})
    return {"options": options, "pagination_hrefs": hrefs, "rows": rows}


def _counter_text(root: Element, label: str, tag: str, cls: str) -> str | None:
    el = next_element_after_text(root, label, tag, cls)
    return None if el is None else el.text().strip()


SIGNUP_CLASS = "g-col-12 basic_container p-1"


_COUNTER_LABELS = frozenset(("Score", "Exercices", "Problèmes"))

# A row of four cells: points, date, an icon, and the task as a link or text.
_ROW = (rf"<tr><td>([^<]*)</td><td>([^<]*)</td><td>(?:<i{_ATTRIBUTES}></i>)?</td>"
        rf"<td>(?:<a{_ATTRIBUTES}>([^<]*)</a>|([^<]*))</td></tr>")
_ROWS = re.compile(_ROW)
_RESOLUTION_TABLE = re.compile(
    r'<div class="resolution_container_table"><table class="table middle_aligned my-0">'
    rf"((?:{re.sub(r'[(](?![?])', '(?:', _ROW)})++)")
_ENCODED_CLASS = re.compile(r'class="[^"]*&')


def _split_resolutions(html: str) -> tuple[str, list[dict]] | None:
    """A plain page without the first rows of its resolution table, and these rows.

    None unless the tree of the whole page would give the same.
    """
    table = _RESOLUTION_TABLE.search(html)
    if table is None or html.count("resolution_container_table") > 1:
        return None
    rest = html[:table.start(1)] + html[table.end(1):]
    if _ENCODED_CLASS.search(rest) or not _is_plain(rest):
        return None
    rows = []
    for pos, cells in enumerate(_ROWS.findall(html, *table.span(1))):
        points, date, linked, label = map(unescape, cells)
        label = linked or label
        # Counters are looked up by the text before them, wherever it stands.
        if not _COUNTER_LABELS.isdisjoint((points, date, label)):
            return None
        rows.append({"pos": pos, "points_raw": points.strip(), "date_raw": date.strip(), "label": label.strip()})
    return rest, rows


def read_profile(html: str | None, with_resolutions: bool = True) -> dict:
    """Raw pieces of a member profile page (texts only, nothing parsed)."""
    split = _split_resolutions(html) if html else None
    root = _parse_plain(split[0]) if split else parse(html)
    name_el = find_first(root, "span", lambda e: "fw-bold" in e.classes())
    signup = find_first(root, "div", lambda e: e.attrs.get("class") == SIGNUP_CLASS)
    out = {
        "page_name": None if name_el is None else name_el.text().strip(),
        "score_raw": _counter_text(root, "Score", "td", "myvalue"),
        "exercises_raw": _counter_text(root, "Exercices", "div", "progress_nb"),
        "problems_raw": _counter_text(root, "Problèmes", "div", "progress_nb"),
        "signup_text": None if signup is None else signup.stripped_text(""),
        "resolutions": split[1] if split and with_resolutions else [],
    }
    if with_resolutions:
        rows = descendants_within(
            root,
            [
                lambda e: e.tag == "div" and "resolution_container_table" in e.classes(),
                lambda e: e.tag == "table" and has_classes(e, "table", "middle_aligned", "my-0"),
                lambda e: e.tag == "tr",
            ],
        )
        pos = len(out["resolutions"])
        for tr in rows:
            cells = list(tr.elements("td"))
            if len(cells) < 4:
                continue
            out["resolutions"].append(
                {
                    "pos": pos,
                    "points_raw": cells[0].stripped_text(""),
                    "date_raw": cells[1].stripped_text(""),
                    "label": cells[3].stripped_text(" "),
                }
            )
            pos += 1
    return out


# ---- Arrow batch functions (run inside ``mapInArrow`` on executors) -----------


def batch_reader(kind: str, keep: list[str], arrow_schema, with_resolutions: bool = True,
                 slice_rows: int = 256):
    """A ``mapInArrow`` function reading the ``html`` column of each batch.

    Columns in ``keep`` pass through unchanged; the page pieces are appended.
    Pages are read and emitted ``slice_rows`` at a time to bound worker memory.
    """

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                records = part.select(keep).to_pylist()
                # One page at a time becomes text, not the batch.
                for rec, page in zip(records, part.column("html")):
                    rec.update(read_listing(page.as_py()) if kind == "listing" else
                               read_profile(page.as_py(), with_resolutions))
                yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return run
