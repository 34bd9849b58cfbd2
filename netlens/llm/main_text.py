"""Main text of web pages, found by a linear-chain conditional random field.

A page is a chain of leaf blocks: runs of text that no block element
interrupts. Features are the tags, classes, ids and roles of a block's
ancestors and the look of its text. The field is trained on labelled pages and
decoded by Viterbi's algorithm, so neighbours decide together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netlens.llm.batches import map_batches
from netlens.llm.labelled_pages import labelled_pages

#: Elements that don't end a block, that have no content, and whose content is no text of the page.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript svg iframe object title button select textarea".split())
#: Hidden elements that hold code, so that all up to the page's end is theirs if they have no end tag.
CODE = frozenset(("script", "style"))
#: A start tag of the first kind ends an open element of the second, up to the third.
CLOSED_BY = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dd", ("dl",)), "dd": ("dt", ("dl",)), "td": ("td", ("tr", "table")), "th": ("th", ("tr", "table")), "tr": ("tr", ("table",)), "option": ("option", ("select",))}
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Open elements at most; as in browsers, further ones count as their neighbours' siblings.
DEEPEST = 512

# A quote counts only after an equals sign. What has matched is never given back, so a tag is read once.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>")
_START = re.compile("</?[a-zA-Z]")
_NAMED = re.compile(r"(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in HIDDEN}

Block = tuple[tuple[str, ...], str, float]


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(start, end, name, is end tag, attributes) of what isn't text, in one forward scan.

    Comments and hidden elements have no name. A hidden element without an end
    tag hides nothing, unless it holds code. A tag or comment that never ends
    takes the rest of the page.
    """
    endless: set[str] = set()
    at = page.find("<")
    while at >= 0:
        end, name, closes, attributes = at + 1, "", False, ""
        if page.startswith("<!--", at):
            # "<!-->" is a whole comment.
            short = next((s for s in (">", "->") if page.startswith(s, at + 4)), "")
            found = page.find("-->", at + 4)
            end = at + 4 + len(short) if short else len(page) if found < 0 else found + 3
        elif _START.match(page, at):
            found = _TAG.match(page, at)
            if not found:
                yield at, len(page), "", False, ""
                return
            end, name, closes, attributes = found.end(), found[2].lower(), bool(found[1]), found[3]
            if name in HIDDEN and not closes and not (name == "svg" and attributes.endswith("/")):
                hidden = None if name in endless else _END[name].search(page, end)
                if hidden:
                    end = hidden.end()
                elif name in CODE:
                    end = len(page)
                else:
                    endless.add(name)
            if name in HIDDEN:
                name = ""
        elif page[at + 1 : at + 2] in ("!", "?", "/"):
            end = page.find(">", at) + 1 or len(page)
        else:
            at = page.find("<", end)
            continue
        yield at, end, name, closes, attributes
        at = page.find("<", end)


class _Open:
    """The open elements, innermost last."""

    def __init__(self):
        self.elements: list[tuple[str, str]] = []
        self.count: Counter[str] = Counter()

    def add(self, tag: str, attributes: str) -> None:
        if len(self.elements) < DEEPEST:
            names = " ".join(f"{'=' if kind.lower() == 'data-main' else ''}{a or b or c}" for kind, a, b, c in _NAMED.findall(attributes)) if attributes else ""
            self.elements.append((tag, f"{tag} {names}" if names else tag))
            self.count[tag] += 1

    def close(self, tag: str, up_to: tuple[str, ...] = ()) -> None:
        """Close the innermost `tag` and all inside it, if it isn't outside an element of `up_to`."""
        if not self.count[tag]:
            return
        for i in range(len(self.elements) - 1, -1, -1):
            if self.elements[i][0] == tag:
                self.count.subtract(name for name, _ in self.elements[i:])
                del self.elements[i:]
                return
            if self.elements[i][0] in up_to:
                return


def leaf_blocks(page: str) -> list[Block]:
    """(ancestors, text, share of the text in links) of each block with text, in page order."""
    blocks: list[Block] = []
    stack = _Open()
    parts: list[str] = []
    linked = at = depth = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(element for _, element in stack.elements[:depth]), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for start, end, tag, closes, attributes in tags(page):
        if start > at:
            parts.append(page[at:start])
            if stack.count["a"]:
                linked += start - at
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if closes:
            stack.close(tag)
        # All that may stand in a head is hidden or empty, so the head needs no end tag.
        elif tag != "head" and tag not in EMPTY and not attributes.endswith("/"):
            if tag in CLOSES_P:
                stack.close("p", ("table", "td", "button"))
            if tag in CLOSED_BY:
                stack.close(*CLOSED_BY[tag])
            stack.add(tag, attributes)
        if tag not in INLINE:
            depth = len(stack.elements)
    parts.append(page[at:])
    flush()
    return blocks


def path_features(path: tuple[str, ...]) -> set[str]:
    """Tags of the ancestors, and the words of their classes, ids and roles without a plural s."""
    found = {f"parent {path[-1].split(' ')[0]}"} if path else {"parent"}
    for element in path:
        tag, *names = element.split(" ")
        found.add(tag)
        found.update("." + word.lower().removesuffix("s") for name in names if not name.startswith("=") for word in re.findall(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}", name))
    return found - {"html", "body"}


def text_features(text: str, linked: float) -> tuple[str, ...]:
    """Length, links and sentence end of the text."""
    return f"length {min(len(text).bit_length() // 2, 5)}", f"links {round(linked * 2)}", f"end {text[-1] in '.!?:;…'}"


class PageModel:
    """Feature weights for the article, against the rest, and weights of neighbouring states."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights
        self.steps = steps.tolist()
        self.paths: dict[tuple[str, ...], float] = {}

    def _score(self, block: Block) -> float:
        path, text, linked = block
        if path not in self.paths:
            if len(self.paths) > 100_000:
                self.paths.clear()
            self.paths[path] = sum(self.weights.get(f, 0.0) for f in path_features(path))
        return self.paths[path] + sum(self.weights.get(f, 0.0) for f in text_features(text, linked))

    def states(self, blocks: list[Block]) -> list[int]:
        """The likeliest chain of states, 1 for the article."""
        (a, b), (c, d) = self.steps
        rest, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = self._score(block)
            if i:
                back.append((rest + a < main + c, rest + b < main + d))
                rest, main = max(rest + a, main + c), max(rest + b, main + d)
            main += score
        state = int(main > rest)
        out = [state] if blocks else []
        for step in reversed(back):
            state = int(step[state])
            out.append(state)
        return out[::-1]

    def extract(self, page: str) -> str:
        blocks = leaf_blocks(page)
        return " ".join(block[1] for block, state in zip(blocks, self.states(blocks), strict=True) if state)


def train(pages: list[str], rounds: int = 250, penalty: float = 0.002) -> PageModel:
    """Maximise the likelihood of the labels (`data-main` of the nearest ancestor) by gradient steps over all pages."""
    chains = [leaf_blocks(page) for page in pages]
    features = [[path_features(p) | set(text_features(t, linked)) for p, t, linked in chain] for chain in chains]
    names = {name: i for i, name in enumerate(sorted({f for chain in features for block in chain for f in block}))}
    n, longest = len(chains), max(map(len, chains))
    x, y, real = np.zeros((n, longest, len(names)), np.float32), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, chain in enumerate(chains):
        for t, (path, _, _) in enumerate(chain):
            x[i, t, [names[f] for f in features[i][t]]] = 1
            labels = re.findall(r"=([01])", " ".join(path))
            y[i, t], real[i, t] = int(labels[-1]) if labels else 0, True
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed, speed_steps = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    pairs = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        score = np.stack([np.zeros((n, longest)), x @ weights], -1)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(ahead[:, t - 1, 0, None] + steps[0], ahead[:, t - 1, 1, None] + steps[1]) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = score[:, t + 1] + behind[:, t + 1]
            step = np.logaddexp(steps[:, 0] + later[:, 0, None], steps[:, 1] + later[:, 1, None])
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        main = np.exp(ahead[..., 1] + behind[..., 1] - whole[:, None])
        slope = np.einsum("ntf,nt->f", x, np.where(real, y - main, 0)) / n - penalty * weights
        both = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - whole[:, None, None, None]
        slope_steps = (seen - (np.exp(both) * pairs[..., None, None]).sum((0, 1))) / n - penalty * steps
        speed, speed_steps = speed + slope**2, speed_steps + slope_steps**2
        weights, steps = weights + 0.3 * slope / np.sqrt(speed), steps + 0.3 * slope_steps / np.sqrt(speed_steps)
    return PageModel({name: float(weights[i]) for name, i in names.items()}, steps)


@lru_cache(maxsize=1)
def trained_model() -> PageModel:
    """The model of the labelled pages that come with this package."""
    return train(labelled_pages())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of `pages` (page_id, url, html).

    The text is the article's blocks in page order, joined by one space; it is
    empty if there is none, or if the html is null, empty or only markup. Text
    without any tag is one block. Repeated rows stay; other columns are not
    read.
    """
    model = trained_model()
    shared = pages.sparkSession.sparkContext.broadcast((model.weights, model.steps))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = _model(shared.value)
        texts = [own.extract(page or "") for page in batch.column(2).to_pylist()]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = pages.select("page_id", "url").schema
    return map_batches(pages.select("page_id", "url", pages["html"].cast("string")), extract, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds) + ", text string, n_chars bigint")


_models: dict[int, PageModel] = {}


def _model(parameters: tuple[dict[str, float], list[list[float]]]) -> PageModel:
    if id(parameters) not in _models:
        _models.clear()
        _models[id(parameters)] = PageModel(parameters[0], np.array(parameters[1]))
    return _models[id(parameters)]
