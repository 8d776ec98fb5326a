"""Pages with missing end tags against the texts they were built from. All texts are made up for the tests."""

import random
import time

import pytest

from railspark.llm.main_text import main_text

STORY = "This is the story of a man who was on the road to the sea and of what he had with him in his bag that day, number {}."
OTHER = "Det var en gång en liten flicka som bodde i skogen tillsammans med sin gamla mormor och deras katt, nummer {}."


def page(rng: random.Random, marked: bool, sentence: str) -> tuple[str, list[str]]:
    """A page that leaves out end tags at random, and its paragraphs."""
    end = lambda tag: rng.choice([f"</{tag}>", "", "\n"])
    texts = [sentence.format(i) for i in range(rng.randrange(3, 9))]
    notice = rng.choice(["", f"<p class=notice>{sentence.format('x')}{end('p')}"])
    body, rest = "", list(texts)
    while rest:
        kind = rng.choice(["p", "p", "ul", "table", "dl"])
        own, rest = rest[:2], rest[2:]
        if kind == "p":
            body += "".join(f"<p>{t}{end('p')}" for t in own)
        elif kind == "ul":
            body += "<ul>" + "".join(f"<li>{t}{end('li')}" for t in own) + f"<li class=ad>{sentence.format('ad')}{end('li')}</ul>"
        elif kind == "dl":
            body += "<dl>" + "".join(f"<dd>{t}{end('dd')}" for t in own) + "</dl>"
        else:
            body += "<table>" + "".join(f"<tr><td class=ad>{sentence.format('ad')}{end('td')}<td>{t}{end('td')}{end('tr')}" for t in own) + "</table>"
    if marked:
        body = f"<article>{notice}{body}</article>"
    else:
        body = notice + body
    head = f"<head><title>Title</title><meta name=a content=b>{end('head')}" + rng.choice(["", "<body>"])
    return f"<!doctype html><html>{head}<nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>{body}<footer>Imprint", texts


@pytest.mark.parametrize("marked", [True, False])
@pytest.mark.parametrize("sentence", [STORY, OTHER])
def test_pages_with_missing_end_tags(marked, sentence):
    rng = random.Random(4)
    for _ in range(300):
        html, texts = page(rng, marked, sentence)
        assert main_text(html).split("\n\n") == texts, html


@pytest.mark.parametrize("unclosed", ["<p>", "<span class=x>", "<li>", "<div id=x><p>", "<b id=y></i>"])
def test_time_grows_with_length_alone(unclosed):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text((unclosed + STORY) * n)
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 40 * max(seconds(1000), 0.005)
