"""Hand-written synthetic page layouts containing the same article, held out from training."""

TITLE = "Council approves the harbour bridge"
FIRST_PARAGRAPH = (
    "The city council voted on Tuesday to build a second bridge over the harbour, ending a dispute "
    "that has lasted for more than ten years and cost two mayors their seats."
)
SECOND_PARAGRAPH = "Work is due to start in spring, and the first trams should cross it within four years."
READER_COMMENT = "I have lived here all my life and I still think that the ferry was the better way to go."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
ARTICLE_TEXT = f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
NAV_LIST = "<ul><li><a href='/'>Home</a><li><a href='/a'>News</a><li><a href='/b'>About</a></ul>"
NAV_BAR = "<a href='/'>Home</a> | <a href='/a'>News</a> | <a href='/b'>Contact us</a>"
COPYRIGHT_NOTICE = "Copyright 2004 Harbour Times. All rights reserved."
COMMENT_THREAD = f"<p>{READER_COMMENT}</p>" * 30

WRAPPED = [
    f"<nav>{NAV_LIST}</nav><div class='content-sidebar-wrap'><article>{ARTICLE}</article>"
    f"<aside><p>{READER_COMMENT}</p></aside></div><footer>{COPYRIGHT_NOTICE}</footer>",
    f"<div class='page sticky-header'><nav>{NAV_LIST}</nav><article>{ARTICLE}</article></div>",
    f"<div class='page sticky-header'>{ARTICLE}</div>",
    f"<article class='post comments-open'>{ARTICLE}</article><div id='comments'>{COMMENT_THREAD}</div>",
    f"<article class='story sponsored'>{ARTICLE}</article><footer>{COPYRIGHT_NOTICE}</footer>",
    f"<div class='widget Blog'><div class='post-body'>{ARTICLE}</div></div>"
    f"<div class='widget Profile'><p>{READER_COMMENT}</p></div>",
    f"<body><form id='aspnetForm'><div id='menu'>{NAV_LIST}</div><div id='content'>{ARTICLE}</div>"
    f"<div id='footer'>{COPYRIGHT_NOTICE}</div></form></body>",
    f"<form><div>{ARTICLE}</div><label>Search</label><button>Go</button></form>",
    f"<div class='layout-right-sidebar'><div class='col'>{ARTICLE}</div>"
    f"<div class='sidebar'>{COMMENT_THREAD}</div></div>",
    f"<app-root><app-navbar>{NAV_BAR}</app-navbar><app-story>{ARTICLE}</app-story>"
    f"<app-comments>{COMMENT_THREAD}</app-comments></app-root>",
    f"<body style='display:none'><div id='nav-wrapper'><main>{ARTICLE}</main></div></body>",
]
WITH_FURNITURE_INSIDE = [
    f"<article>{ARTICLE}<p hidden>{READER_COMMENT}</p>"
    f"<div style='color:red; DISPLAY: none'><p>{READER_COMMENT}</div>",
    f"<article>{ARTICLE}<p class='sr-only'>{READER_COMMENT}</p><input hidden></article>",
    f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH} <span class='advert'>Buy <b>boats</b> now</span></p>"
    f"<p>{SECOND_PARAGRAPH.replace(' spring,', ' <span class=ad>Cheap tram passes</span> spring,')}</p>"
    "</article>",
    f"<article>{ARTICLE}<div id='disqus_thread'>{COMMENT_THREAD}</div></article>",
    f"<main><article><header><h1>{TITLE}</h1></header><div class='entry-content'>{BODY}"
    f"<div class='sharedaddy share'>{NAV_BAR}</div></div><footer>{READER_COMMENT}</footer></article>"
    f"<section class='related-posts'><article><h2>Ferry</h2><p>{READER_COMMENT}</article></section></main>",
    f"<div class='post'><div class='post-header'><h1>{TITLE}</h1></div>"
    f"<div class='post-text'>{BODY}</div><div class='post-footer'>{READER_COMMENT}</div></div>",
    f"<header><h1>Harbour Times</h1></header><div><h1>{TITLE}</h1><div class='article-body'>{BODY}"
    f"</div></div><ol class='commentlist'><li><article>{COMMENT_THREAD}</article></ol>",
    f"<article><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</section><aside>{READER_COMMENT}</aside>"
    f"<section><p>{SECOND_PARAGRAPH}</section></article><div><p>{READER_COMMENT}</p></div>",
]
WITHOUT_LANDMARKS = [
    f"<table><tr><td>{NAV_BAR}</td></tr><tr><td>{ARTICLE}</td></tr>"
    f"<tr><td>{COPYRIGHT_NOTICE}</td></tr></table>",
    f"<table><tr><td colspan=2><b>Harbour Times</b><tr><td>{NAV_BAR.replace('|', '<br>')}<td>{ARTICLE}"
    "<tr><td colspan=2>&copy; 1999 Harbour Times</table>",
    f"<div>{NAV_BAR}</div><div>{ARTICLE}</div><div>{COPYRIGHT_NOTICE}</div>",
    f"<div><div>{NAV_LIST}</div><div><h2>{TITLE}</h2>"
    f"<div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div></div>",
    f"<body><center>{NAV_BAR}</center><hr>{ARTICLE}<hr><p>{COPYRIGHT_NOTICE}</p></body>",
    f"<div class='a1'><div class='b2'>{NAV_LIST}</div><div class='c3'>{ARTICLE}</div>"
    f"<div class='d4'><h3>More news</h3>{NAV_LIST}</div></div><div class='e5'>Harbour Times Ltd</div>",
]
LIKE_REAL_SITES = [
    # A blog theme with a title bar, post navigation and a reply form.
    f"<div id='page' class='site'><a class='skip-link screen-reader-text' href='#c'>Skip</a>"
    f"<header id='masthead'><h1 class='site-title'><a href='/'>Harbour Times</a></h1></header>"
    f"<div id='primary' class='content-area'><main id='main' class='site-main'>"
    f"<article id='post-7' class='post-7 post type-post hentry category-social tag-menu'>"
    f"<header class='entry-header'><h1 class='entry-title'>{TITLE}</h1></header>"
    f"<div class='entry-content'>{BODY}</div></article><nav class='post-navigation'>{NAV_BAR}</nav>"
    f"<div id='respond'><h3>Leave a Reply</h3><form><textarea>Hi</textarea></form></div></main>"
    f"</div><div id='secondary' class='widget-area'><p>{READER_COMMENT}</div></div>",
    # A wiki page with high link density in the article text.
    f"<div id='mw-navigation'>{NAV_LIST}</div><div id='content' role='main'><h1>{TITLE}</h1>"
    f"<div id='bodyContent'><div id='toc'>{NAV_LIST}</div>"
    f"<p>{' '.join(f'<a href=/w>{word}</a>' if len(word) > 5 else word for word in FIRST_PARAGRAPH.split())}"
    f"<p>{SECOND_PARAGRAPH}</div></div><div id='footer'>{COPYRIGHT_NOTICE}</div>",
    # A news site with the title outside the article body and teasers that also use <article>.
    f"<main><div class='hero'><h1>{TITLE}</h1></div><div class='grid'><article>{BODY}</article>"
    f"<aside>{f'<article><h2>Ferry</h2><p>{READER_COMMENT}</article>' * 5}</aside></div></main>",
    f"<main><article>{ARTICLE}</article><section><h2>More stories</h2>"
    f"{'<article><h3><a href=/1>Ferry fares to rise</a></h3><p>Fares go up.</p></article>' * 3}"
    "</section></main>",
    # An article body split across containers of the same class, with ads between them.
    f"<h1>{TITLE}</h1><div class='story-text'><p>{FIRST_PARAGRAPH}</div><div id='div-gpt-ad-1'>{READER_COMMENT}</div>"
    f"<div class='story-text'><p>{SECOND_PARAGRAPH}</div><div class='cc-window cookieBanner'>{READER_COMMENT}</div>",
    # A documentation page that starts with its table of contents.
    f"<div class='wy-nav-side'>{NAV_LIST * 20}</div><section class='wy-nav-content-wrap'>"
    f"<div class='document' itemprop='articleBody'>{ARTICLE}</div><footer>{COPYRIGHT_NOTICE}</footer>",
    # Comments as nested articles, and a thread far longer than the article.
    f"<article>{ARTICLE}<section><h2 class='comments-title'>3 comments</h2>"
    f"{f'<article class=comment><p>{READER_COMMENT}</article>' * 40}</section></article>",
    f"<div>{ARTICLE}</div><div class='user-comments'><h1>Comments</h1>{COMMENT_THREAD * 5}</div>",
    # Main content with misleading boilerplate keywords in its class names and IDs.
    f"<article><h1 class='article-header'>{TITLE}</h1><p class='lead'>{FIRST_PARAGRAPH}</p>"
    f"<p id='social-impact'>{SECOND_PARAGRAPH}</p></article>",
    f"<article><h1 id='cookie-recipes'>{TITLE}</h1><section id='legal-background'>{BODY}</section>",
    f"<div class='ad-layout'><div class='main-content'>{ARTICLE}</div></div>"
    f"<div class='modal'><h1>Subscribe</h1><p>{READER_COMMENT}</p></div>",
    f"<main><h1>{TITLE}</h1><div class='text-block share-selection'>{BODY}</div></main>",
    f"<div class='container'><div class='row'><div class='col-md-8'>{ARTICLE}</div>"
    f"<div class='col-md-4'><h4>About us</h4><p>{READER_COMMENT}</p>{NAV_LIST}</div></div></div>",
    f"<div><p>{READER_COMMENT}</p></div><article>{ARTICLE}</article><div class='end'>Harbour Road 1</div>",
]
