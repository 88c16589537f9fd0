"""Invented pages whose article stands in unusual places."""

import pytest

from tripflow.llm.html import main_text, train_block_tree

PARTS = [
    "The bridge is open again",
    "After two years of work the old bridge over the river was opened to walkers and cyclists on Sunday morning.",
    "It rained.",
    "The next step is a new path along the northern bank, which the town wants to finish before the summer.",
]
BODY = f"<h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}</p>" for p in PARTS[1:])
ARTICLE = f"<article>{BODY}</article>"
BEFORE, AFTER = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>', "<footer>All rights reserved.</footer>"


@pytest.fixture(scope="module")
def tree():
    return train_block_tree()


@pytest.mark.parametrize(
    "page",
    [
        f"{BEFORE}<form action='/'>{ARTICLE}<button>Send</button></form>{AFTER}",
        f"<form>{BEFORE}<div>{BODY}</div>{AFTER}</form>",
        f'<nav><a href="/">Home</a>{ARTICLE}{AFTER}',
        f'{BEFORE}<div class="page no-sidebar">{ARTICLE}</div>{AFTER}',
        f'{BEFORE}<div class="comments-open">{ARTICLE}</div>{AFTER}',
        f'{BEFORE}<div class="social-science">{BODY}</div>{AFTER}',
        f'{BEFORE}<div id="search-results">{ARTICLE}</div>{AFTER}',
        f"{BEFORE}<header>Site<main>{BODY}</main></header>{AFTER}",
    ],
)
def test_article_is_kept_whole(tree, page):
    assert main_text(f"<html><body>{page}</body></html>", tree) == "\n".join(PARTS)


@pytest.mark.parametrize(
    "extra",
    [
        "<form><p>Leave your address here and you will get a letter with all the news of the town on every Friday.</p></form>",
        '<div class="site-footer"><p>The town council is responsible for what is written on this page and on others.</p></div>',
        '<div id="comment-list"><article><p>We walked over it with the children on Sunday and it was a lovely day out.</p></article></div>',
        '<aside><article><p>The old mill will be sold to a family that wants to grind flour in it once more.</p></article></aside>',
        '<section class="related posts"><p>Ten more bridges in the county that you can cross on foot or by bicycle.</p></section>',
    ],
)
def test_what_stands_beside_the_article_is_left_out(tree, extra):
    assert main_text(f"<html><body>{BEFORE}{ARTICLE}{extra}{AFTER}</body></html>", tree) == "\n".join(PARTS)
