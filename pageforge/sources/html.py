"""Per-page HTML helper used inside the extraction tasks.

Builds a small element tree with the standard library's ``html.parser``,
recovering from the markup real crawls contain the way browsers and libxml2
do for the cases that matter here: void elements, a ``<p>`` closed by the
next block element, ``<li>`` closed by the next ``<li>``, stray end tags
ignored, truncated documents closed at the end.  A selector is a list of
compound steps joined by descendant (' '), child ('>') or adjacent-sibling
('+') combinators; a step matches a tag, classes, an id or an attribute
prefix.  That is exactly what the source specs use, nothing more.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen",
}

# Start tags that implicitly close an open <p>.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
    "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "listing", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "ul", "xmp",
}

# Start tags that close an open element of the same family.
SELF_CLOSING_FAMILY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

# A family-close stops at these containers (an <li> never closes across a list).
SCOPE_BOUNDARY = {"ul", "ol", "table", "div", "article", "section", "body", "html", "nav"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def element_children(self):
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        """All descendant text joined with no separator (script and style excluded)."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.element_children()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.element_children()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, index):
        del self.stack[index:]

    def _implied_close(self, tag):
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._close_to(i)
                    break
                if t in SCOPE_BOUNDARY or t in ("button",):
                    break
        family = SELF_CLOSING_FAMILY.get(tag)
        if family:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in family:
                    self._close_to(i)
                    break
                if t in SCOPE_BOUNDARY:
                    break

    def handle_starttag(self, tag, attrs):
        self._implied_close(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._implied_close(tag)
        parent = self.stack[-1]
        parent.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def detach(root: Node) -> None:
    """Unlink all elements from their parents, so that a tree is freed with its last user.

    Otherwise elements hold each other until the garbage collector runs.
    """
    for node in root.iter():
        node.parent = None


# --- selectors ---------------------------------------------------------------

_STEP = re.compile(
    r"""^(?P<tag>[a-zA-Z][a-zA-Z0-9]*)?(?P<rest>(?:[.#][\w-]+|\[[\w-]+\^="[^"]*"\])*)$"""
)
_PART = re.compile(r"""([.#])([\w-]+)|\[([\w-]+)\^="([^"]*)"\]""")


class Step:
    __slots__ = ("tag", "classes", "id", "prefixes")

    def __init__(self, text):
        m = _STEP.match(text)
        if not m:
            raise ValueError(f"unsupported selector step: {text!r}")
        self.tag = (m.group("tag") or "").lower() or None
        self.classes = []
        self.id = None
        self.prefixes = []
        for kind, name, attr, prefix in _PART.findall(m.group("rest")):
            if kind == ".":
                self.classes.append(name)
            elif kind == "#":
                self.id = name
            else:
                self.prefixes.append((attr, prefix))

    def matches(self, node: Node) -> bool:
        if self.tag and node.tag != self.tag:
            return False
        if self.classes:
            have = node.classes()
            if any(c not in have for c in self.classes):
                return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        for attr, prefix in self.prefixes:
            value = node.attrs.get(attr)
            if value is None or not value.startswith(prefix):
                return False
        return True


def compile_selector(selector: str):
    """'div.tags a.tag' -> [(None, Step), (' ', Step)]; combinators ' ', '>', '+'."""
    tokens = re.sub(r"\s*([>+])\s*", r" \1 ", selector.strip()).split()
    steps = []
    combinator = None
    for tok in tokens:
        if tok in (">", "+"):
            combinator = tok
            continue
        steps.append((combinator if steps else None, Step(tok)))
        combinator = " "
    return steps


def _previous_element_sibling(node: Node):
    parent = node.parent
    if parent is None:
        return None
    prev = None
    for child in parent.children:
        if child is node:
            return prev
        if isinstance(child, Node):
            prev = child
    return None


def _matches_chain(node: Node, steps, i: int, scope: Node) -> bool:
    """Does ``node`` match steps[i] with steps[:i] satisfied by its ancestors or siblings?

    As in CSS, combinators look at the whole document, not only inside the
    element the search starts from; ``scope`` only bounds where matches are
    collected.
    """
    comb, step = steps[i]
    if not step.matches(node):
        return False
    if i == 0:
        return True
    if comb == ">":
        parent = node.parent
        return parent is not None and _matches_chain(parent, steps, i - 1, scope)
    if comb == "+":
        prev = _previous_element_sibling(node)
        return prev is not None and _matches_chain(prev, steps, i - 1, scope)
    anc = node.parent
    while anc is not None:
        if _matches_chain(anc, steps, i - 1, scope):
            return True
        anc = anc.parent
    return False


def select(scope: Node, steps):
    """All descendants of ``scope`` matching the compiled selector, in document order."""
    last = len(steps) - 1
    return [n for n in scope.iter() if _matches_chain(n, steps, last, scope)]


def select_one(scope: Node, steps):
    last = len(steps) - 1
    for n in scope.iter():
        if _matches_chain(n, steps, last, scope):
            return n
    return None
