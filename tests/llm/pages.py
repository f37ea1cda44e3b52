"""Hand-written HTML templates for common site layouts, held out from the extractor's training data.

In each template, ``{title}`` and ``{body}`` form the article. Everything else is boilerplate to remove.
"""

from __future__ import annotations

from tests.llm.corpus import TextGenerator

TEMPLATES = {
    "blog": """<!DOCTYPE html><html><head><title>{short}</title><style>p {{ color: red }}</style></head>
        <body class="single has-sidebar"><div id="page" class="site">
        <header id="masthead"><p class="site-title"><a href="/">{short}</a></p><nav><ul>{links}</ul></nav></header>
        <div id="content" class="site-content"><main id="main"><article class="post type-post tag-news">
        <header class="entry-header"><h1 class="entry-title">{title}</h1></header>
        <div class="entry-content">{body}
        <div class="sharedaddy sd-sharing"><h3>Share this</h3><ul>{links}</ul></div></div>
        <footer class="entry-footer">Posted in <a href="/c">{short}</a></footer></article>
        <div id="comments"><h2>3 thoughts</h2><ol class="comment-list">
        <li><article class="comment-body"><footer>{short}</footer>
        <div class="comment-content"><p>{long}</p></div></article>
        <li><article class="comment-body"><footer>{short}</footer>
        <div class="comment-content"><p>{long}</p></div></article>
        </ol><form><p>{short}</p><label>Name</label><input name=n><textarea>{short}</textarea></form></div></main>
        <aside class="widget-area"><section class="widget"><h2>About</h2><p>{long}</p></section></aside></div>
        <footer id="colophon"><p>{medium}</p></footer></div></body></html>""",
    "named boxes": """<div id="topBar">{short}</div><div class="cookie-consent">{medium}<button>OK</button></div>
        <div class="mainMenu"><ul>{links}</ul></div><div class="wrapper"><div class="story"><h1>{title}</h1>{body}
        <div class="advert"><p>{medium}</p></div></div><div class="sidebar"><h3>{short}</h3><p>{long}</p></div>
        <div class="user-comments"><div class="c"><p>{long}</p></div><div class="c"><p>{medium}</p></div></div></div>
        <div class="site-footer"><p>{medium}</p></div>""",
    "nameless boxes": """<div class="x1"><a href="/">{short}</a><ul>{links}</ul></div>
        <div class="x2"><div class="x3"><h1>{title}</h1>{body}</div>
        <div class="x4"><h3>{short}</h3><ul>{links}</ul></div></div>
        <div class="x5">{short} <a href="/terms">Terms</a></div>""",
    "layout table": """<BODY><TABLE width=100%><TR><TD colspan=2><A href=/>{short}</A>
        <TR><TD width=20%><UL>{links}</UL><TD><H1>{title}</H1>{body}
        <TR><TD colspan=2><FONT size=1>&copy; {short}</FONT></TABLE>""",
    "page-wide form": """<form id="pageForm"><div id="header"><ul>{links}</ul></div>
        <div id="main"><h1>{title}</h1>{body}</div><div id="footer">{medium}</div></form>""",
    "bare semantic": """<header><h1>{short}</h1></header><nav><ul>{links}</ul></nav><div class="ad">{medium}</div>
        <main><article><h1>{title}</h1>{body}<aside><p>{long}</p></aside>
        <section class="comments"><h2>{short}</h2><p>{long}</p><p>{long}</p></section></article></main>
        <footer>{medium}</footer>""",
    "plain article": """<nav><ul>{links}</ul></nav><div class="promo">{medium}</div>
        <article><h1>{title}</h1>{body}</article><footer>{medium}</footer>""",
    "roles": """<div role="banner">{short}</div><div role="navigation"><ul>{links}</ul></div>
        <div role="main"><h2>{title}</h2>{body}</div><div role="complementary"><p>{long}</p></div>
        <div role="contentinfo"><p>{medium}</p></div>""",
}


def make_example_pages(per_template: int) -> list[tuple[str, str, str]]:
    """Return (template name, HTML, article text) tuples, with articles ranging from one line to very long."""
    generator, pages = TextGenerator(1), []
    for name, template in TEMPLATES.items():
        for _ in range(per_template):
            title, count = generator.line(7), generator.random.choice(
                [1, 2, 3, 5, 8, 40]
            )
            paragraphs = [
                generator.line(generator.random.choice([1, 8, 20, 40, 40, 90, 2_000]))
                for _ in range(count)
            ]
            page = template.format(
                title=title,
                body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
                links="".join(
                    f'<li><a href="/{word}">{word}</a>' for word in generator.words(5)
                ),
                short=generator.line(3),
                medium=generator.line(15),
                long=generator.line(80),
            )
            pages.append((name, page, " ".join([title, *paragraphs])))
    return pages
