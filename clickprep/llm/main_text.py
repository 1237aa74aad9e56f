"""The main text of web pages, by a recurrent network that labels every block.

A bidirectional LSTM reads a page's blocks in order, each as hashed vectors of its element
path and its words, and so judges a block by all that stands before and after it. It is
trained on pages made up from common layouts, in which every block's role is known.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickprep.llm.blocks import contains
from clickprep.llm.page_blocks import page_blocks
from clickprep.llm.words import Texts, Words, find_words, hash_ranges

TRAINING_PAGES, EPOCHS = 3600, 12
PATH_SIZE, WORD_SIZE, HIDDEN = 768, 384, 16
_INPUTS = PATH_SIZE + WORD_SIZE + 3
# Log odds from which a block is kept: doubtful ones are, as they are mostly very short paragraphs.
LEAST_SCORE = -1.5
# Blocks times pages that are labelled at once.
_BATCH_BLOCKS = 16_384

Model = dict[str, np.ndarray]
Block = tuple[tuple[str, ...], str, float]


# ASCII letters in lower case; signs and digits separate words.
_PLAIN = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


@lru_cache(maxsize=100_000)
def _path_places(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({zlib.crc32(label.encode()) % PATH_SIZE for label in path})


def _hashed_words(raw: list[bytes]) -> tuple[Texts, Words, np.ndarray]:
    """Texts in plain letters, their words and the words' hashes."""
    texts = Texts(0, _PLAIN[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.r_[0, np.cumsum([len(r) for r in raw], dtype=np.int64)])
    words = find_words(texts)
    return texts, words, hash_ranges(texts.data, words.starts, words.ends)


@lru_cache(maxsize=1)
def _known_words() -> np.ndarray:
    """Hashes of the words that mean something: ordinary ones, and the longer ones of the phrases.

    All others count as one, lest they pass for known ones.
    """
    telling = [word for phrase in _PHRASES for word in phrase.split() if len(word) > 3]
    return np.unique(_hashed_words([f"{word} ".encode() for word in (*telling, *_WORDS)])[2])


def _inputs(blocks: list[Block]) -> np.ndarray:
    """One row per block: its path, its words, its length and its share of links."""
    out = np.zeros((len(blocks), _INPUTS), dtype=np.float32)
    places = [_path_places(path) for path, _, _ in blocks]
    out[np.repeat(np.arange(len(blocks)), [len(p) for p in places]), [x for p in places for x in p]] = 1
    raw = [text.encode("utf-8", "replace") for _, text, _ in blocks]
    sizes = np.array([len(r) for r in raw])
    _, words, hashes = _hashed_words(raw)
    buckets = np.where(contains(_known_words(), hashes), hashes % np.uint64(WORD_SIZE - 1) + np.uint64(1), 0).astype(np.int64)
    counts = np.bincount(words.text_of() * WORD_SIZE + buckets, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.minimum(1, counts / np.sqrt(np.maximum(1, words.counts))[:, None])
    out[:, -3] = np.log1p(np.minimum(sizes, 1000)) / 10
    out[:, -2] = [share for _, _, share in blocks]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order; the padding stays behind them."""
    steps = np.arange(x.shape[1])[None, :]
    order = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, order[:, :, None], axis=1)


def _forward(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over ``x (pages, blocks, inputs)``: its outputs, and what going back needs."""
    pages, steps, _ = x.shape
    gates_in = x @ w
    h, c, out, trace = np.zeros((pages, HIDDEN), x.dtype), np.zeros((pages, HIDDEN), x.dtype), [], []
    for t in range(steps):
        z = gates_in[:, t] + h @ u
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, h_before = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        out.append(h)
        trace.append((i, f, o, g, before, c, h_before))
    return np.stack(out, axis=1), trace


def _backward(x: np.ndarray, u: np.ndarray, trace: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_z = np.zeros((*x.shape[:2], 4 * HIDDEN), x.dtype)
    d_u, d_h, d_c = np.zeros_like(u), 0.0, 0.0
    for t in range(x.shape[1] - 1, -1, -1):
        i, f, o, g, before, c, h_before = trace[t]
        d_h = d_h + d_out[:, t]
        tanh_c = np.tanh(c)
        d_c = d_c + d_h * o * (1 - tanh_c ** 2)
        z = d_z[:, t] = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g ** 2)], axis=1)
        d_u += h_before.T @ z
        d_h, d_c = z @ u.T, d_c * f
    return np.einsum("bti,btj->ij", x, d_z, optimize=True), d_u


def _scores(model: Model, x: np.ndarray, lengths: np.ndarray) -> tuple:
    ahead, trace_a = _forward(x, model["wa"], model["ua"])
    turned = _turned(x, lengths)
    back, trace_b = _forward(turned, model["wb"], model["ub"])
    both = np.concatenate([ahead, _turned(back, lengths)], axis=2)
    return both @ model["v"] + model["bias"], both, turned, trace_a, trace_b


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), _INPUTS), dtype=np.float32)
    for row, page in enumerate(pages):
        x[row, :len(page)] = page
    return x, lengths


_MAIN_BOXES = ['article', 'main', 'main><article', 'div class="content"', 'div class="post-content"', 'div id="main"><article', 'div class="article-body"',
               'div class="entry"', 'section class="story"', 'div id="page"><div class="text"', 'div class="postBody"', 'div id="mainContent"', 'div itemprop="articleBody"']
# Boxes whose names tell nothing about what they hold.
_PLAIN_BOXES = ['div', 'div><div', 'div class="container"', 'div class="row"><div class="col-md-8"', 'div class="row"><div class="col-lg-9"', 'div class="column is-8"',
                'div class="css-x1"', 'div class="wrapper"><div class="inner"', 'section', 'table><tr><td', 'div class="w-full px-4"', 'div id="wrap"', 'center']
_PLAIN_SIDES = ['div', 'p', 'div><p', 'div class="row"><div class="col-md-4"><p', 'div class="row"><div class="col-lg-3"><div', 'div class="column is-4"><p', 'ul><li', 'div class="css-x2"',
                'section><p', 'table><tr><td', 'div class="w-full px-4"><p', 'small', 'div><ul><li']
_TEXT_BLOCKS = ["p", "p", "p", "p", "h2", "h3", "ul><li", "ol><li", "blockquote", "blockquote><p", "pre", "table><tr><td", "figure><figcaption", "div", "section><p", "dl><dd"]
# Boxes of the page around the article, and of things that often stand inside it.
_AROUND = ["nav><ul><li", 'div class="menu"><ul><li', 'div id="nav"', "header", 'header class="site-header"><p', 'div class="header"', "header><h1", "header><h2",
           "aside", "aside><p", 'div class="sidebar"><p', 'div id="sidebar"><ul><li', "footer", "footer><p", 'div class="footer"><p', 'div id="footer"', 'div class="ad"',
           'div class="ads"', 'div class="advert"><p', 'div class="banner"', 'div class="cookie-notice"><p', 'div class="cookie-banner"', 'div class="notice"', 'div class="notice"><p',
           'div id="consent"><p', 'div role="alert"', "form><p", "form><div", "form><button", 'form class="search"', "form><fieldset", 'div class="breadcrumb"', 'div class="related"><ul><li',
           'section class="comments"><p', 'div id="comments"><div class="comment"><p', 'div class="comment"', 'ol class="commentlist"><li', 'section id="comments"><article class="comment"><p',
           'div class="share"', 'div class="social"', 'div class="newsletter"><p', 'div class="promo"', 'div class="sponsored"><p', 'div class="popup"', 'div class="pagination"', 'div class="copyright"',
           "select><option", "textarea", "button", "dialog><p"]
_INSIDE = [box for box in _AROUND if not box.startswith(("header", "div class=\"header", "nav", "footer"))]

# What menus, notices, adverts, forms and comments usually say.
_PHRASES = [
    "Home", "About us", "Contact", "Contact us", "Log in", "Sign in", "Sign up", "Register", "Search", "Menu", "Skip to content", "Next page", "Previous page", "Back to top", "Read more", "Load more",
    "Advertisement", "Advert", "Sponsored", "Sponsored content", "Promoted", "Buy now", "Shop now", "Special offer: free shipping on all orders today", "Get 20% off your first order",
    "We use cookies to improve your experience.", "We use cookies", "This site uses cookies. By continuing you accept our cookie policy.", "Accept all cookies", "Manage your privacy settings",
    "Subscribe to our newsletter", "Enter your email address", "Sign up for our newsletter and never miss a story", "Please enable JavaScript", "Create a free account to continue",
    "Share this article", "Share on Facebook", "Tweet", "Follow us on Twitter", "Print", "Leave a comment", "Reply", "Post a comment", "3 comments", "Great article, thanks for sharing!", "Report this comment",
    "Related articles", "You may also like", "Most read", "Recommended for you", "Popular posts", "Tags", "Categories", "Archive",
    "Copyright 2024", "Privacy policy", "Terms of use", "Terms and conditions", "Imprint",
    "Startseite", "Impressum", "Datenschutz", "Anzeige", "Wir verwenden Cookies", "Accueil", "Mentions légales", "Publicité", "Nous utilisons des cookies", "Inicio", "Aviso legal", "Publicidad", "Usamos cookies"]
# Ordinary words, so that a known word is no sign of a notice.
_WORDS = """the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all were when we there can an your which their said if
do will each about how up out them then she many some so these would other into has more her two like him see time could no make than first been its who now people my made over did down only
way find use may water long little very after words called just where most know get through back much before go good new write our used me man too any day same right look think also around
another came come work three word must because does part even place well such here take why things help put years different away again off went old number great tell men say small every found
still between name should home big give air line set own under read last never us left end along while might next sound below saw something thought both few those always looked show large often
together asked house world going want school important until form food keep children feet land side without boy once animals life enough took four head above kind began almost live page got earth
river stone winter summer mill city village king mother letter music garden science war history market road bridge""".split()


def _element(box: str, text: str) -> str:
    names = [part.split()[0] for part in box.split("><")]
    return f"<{box}>{text}" + "".join(f"</{name}>" for name in reversed(names))


def made_up_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page in a common layout, and the texts of its article.

    The article has ordinary or invented words. In half of the pages it stands in a box without
    a telling name; things around it then show by their own names, their links or their words.
    """
    ordinary = rng.choice([0.0, 0.5, 0.95])
    seen: set[str] = set()

    def words(least: int, most: int) -> str:
        # The first words of the list are the most frequent ones of the language.
        common = _WORDS[:rng.choice([12, 40, len(_WORDS)])]
        made = [rng.choice(common) if rng.random() < ordinary else "".join(rng.choices("abcdefghijklmnoprstuvwéäñ", k=rng.randint(2, 9)))
                for _ in range(rng.randint(least, most))]
        text = " ".join(made).capitalize() + rng.choice([".", ".", "", "?"])
        return text if text not in seen and not seen.add(text) else words(least + 1, most + 1)

    def boilerplate(boxes: list[str], plain: list[str]) -> str:
        if rng.random() < 0.5:
            text = rng.choice(_PHRASES)
            return _element(rng.choice(plain if rng.random() < 0.6 else boxes), f'<a href="/x">{text}</a>' if rng.random() < 0.3 else text)
        text = words(1, rng.choice([3, 12, 30]))
        linked = rng.random() < 0.4
        return _element(rng.choice(plain if linked and rng.random() < 0.3 else boxes), f'<a href="/x">{text}</a>' if linked else text)

    main: set[str] = set()
    body = []
    for place in range(rng.choice([1, 2, 4, 8, 16])):
        text = words(1 if place else 3, rng.choice([1, 5, 20, 80]) if place else 20)
        main.add(text)
        body.append(_element("h1" if place == 0 and rng.random() < 0.7 else rng.choice(_TEXT_BLOCKS), text))
        if rng.random() < 0.12:
            body.append(boilerplate(_INSIDE, ["p", "div", "p", "span"]))
    article = "".join(body)
    if rng.random() < 0.9:
        article = _element(rng.choice(_MAIN_BOXES if rng.random() < 0.5 else _PLAIN_BOXES), article)
    before, after = ("".join(boilerplate(_AROUND, _PLAIN_SIDES) for _ in range(rng.randint(0, 5))) for _ in range(2))
    title = f"<head><title>{words(1, 9)}</title></head>" if rng.random() < 0.8 else ""
    page = before + article + after
    if rng.random() < 0.3:
        page = _element(rng.choice(["div", 'div id="page"', 'div class="wrapper"', 'div class="container"']), page)
    return f"<html>{title}<body>{page}</body></html>", main


@lru_cache(maxsize=1)
def train_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Fits the network on ``pages`` made-up pages by gradient descent (Adam)."""
    rng, random_ = random.Random(seed), np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        html, main = made_up_page(rng)
        blocks = page_blocks(html)
        examples.append((_inputs(blocks), np.array([text in main for _, text, _ in blocks], dtype=np.float32)))
    examples.sort(key=lambda e: len(e[1]))
    batches = []
    for start in range(0, pages, 60):
        x, lengths = _padded([e[0] for e in examples[start:start + 60]])
        y = np.zeros(x.shape[:2], dtype=np.float32)
        for row, (_, labels) in enumerate(examples[start:start + 60]):
            y[row, :len(labels)] = labels
        batches.append((x, lengths, y, np.arange(x.shape[1])[None, :] < lengths[:, None]))
    scale = lambda *shape: (random_.standard_normal(shape) * 0.15).astype(np.float32)
    model = {"wa": scale(_INPUTS, 4 * HIDDEN), "ua": scale(HIDDEN, 4 * HIDDEN), "wb": scale(_INPUTS, 4 * HIDDEN), "ub": scale(HIDDEN, 4 * HIDDEN),
             "v": scale(2 * HIDDEN), "bias": np.zeros(1, dtype=np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        for number in random_.permutation(len(batches)):
            x, lengths, y, real = batches[number]
            score, both, turned, trace_a, trace_b = _scores(model, x, lengths)
            error = ((_sigmoid(score) - y) * real / real.sum()).astype(np.float32)
            d_both = error[:, :, None] * model["v"]
            d_wa, d_ua = _backward(x, model["ua"], trace_a, d_both[:, :, :HIDDEN])
            d_wb, d_ub = _backward(turned, model["ub"], trace_b, _turned(d_both[:, :, HIDDEN:], lengths))
            slopes = {"wa": d_wa, "ua": d_ua, "wb": d_wb, "ub": d_ub, "v": np.einsum("bt,bth->h", error, both), "bias": error.sum(keepdims=True)[0]}
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                model[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def label_blocks(model: Model, pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the main text."""
    out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
    waiting: list[int] = []
    order = sorted((n for n, blocks in enumerate(pages) if blocks), key=lambda n: len(pages[n]))
    for place, number in enumerate(order):
        waiting.append(number)
        if place + 1 == len(order) or len(pages[order[place + 1]]) * (len(waiting) + 1) > _BATCH_BLOCKS:
            flat = _inputs([block for n in waiting for block in pages[n]])
            cuts = np.cumsum([len(pages[n]) for n in waiting])[:-1]
            x, lengths = _padded(np.split(flat, cuts))
            scores = _scores(model, x, lengths)[0]
            for row, n in enumerate(waiting):
                out[n] = scores[row, :lengths[row]] > LEAST_SCORE
            waiting = []
    return out


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replaces the column ``html`` by ``text``, the main text of each page.

    The text holds the article's blocks in page order, separated by empty lines. It leaves
    out menus, page headers and footers, sidebars, notices, adverts, forms and comments. A
    null or empty page has an empty text. Other columns stay; one named ``text`` is replaced.
    """
    model = train_labeller()
    others = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                blocks = [page_blocks(page or "") for page in part.column("_html").to_pylist()]
                texts = ["\n\n".join(text for (_, text, _), keep in zip(page, kept) if keep) for page, kept in zip(blocks, label_blocks(model, blocks))]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(texts, pa.string())], names=[*others, "text"])

    fields = [pages.schema[c] for c in others]
    return (pages.select(*others, pages[html].alias("_html"))
            .mapInArrow(extract, T.StructType([*fields, T.StructField("text", T.StringType())])))
