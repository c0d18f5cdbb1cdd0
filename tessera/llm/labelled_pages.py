"""Pages made up to train the main-text model, with their main text marked.

``data-main`` marks an element that belongs to the main text with all it holds,
``data-not`` one within it that doesn't.  The pages show the usual layouts:
semantic elements, named containers, tables, and plain paragraphs.
"""

_TEXT = (
    "The river rose again during the night, and by morning the lower road was closed to traffic.",
    "Nobody had expected that much rain in June.",
    "Short.",
    "Engineers who inspected the bridge said that the piers had held, although two of the older ones will need repairs before winter, and the council has set money aside for the work.",
    "“We were lucky,” said the mayor, “but luck is not a plan.”",
    "Volunteers carried sandbags until the early hours; the school served tea and soup to everyone who came.",
)


def _p(*numbers: int, mark: str = "") -> str:
    return "".join(f"<p{mark}>{_TEXT[n]}</p>" for n in numbers)


_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul>'
_RELATED = '<ul><li><a href="/1">Storm damages harbour wall</a></li><li><a href="/2">New ferry timetable</a></li></ul>'

LABELLED_PAGES = [
    f'<body><nav>{_MENU}</nav><div class="ad">Buy two boots and get one free this week only.</div><article data-main><h1>River rises again</h1>'
    f"{_p(0, 1, 2, 3)}</article><footer>© Valley Post. All rights reserved, and no part may be copied without consent.</footer></body>",
    f'<body><header><div class="logo">Valley Post</div>{_MENU}</header><main data-main><h1>Bridge holds</h1>{_p(3, 4)}<h2>What comes next</h2>'
    f'{_p(5, 2)}<aside data-not><h3>More</h3>{_RELATED}</aside><blockquote>{_TEXT[4]}</blockquote></main><aside>{_p(1)}{_RELATED}</aside>'
    f"<footer><p>Contact the editors at the address below.</p>{_MENU}</footer></body>",
    f'<body><div id="header"><h2>Valley Post</h2></div><div class="menu">{_MENU}</div><div id="content" data-main><h1>After the flood</h1>{_p(5, 0, 1)}'
    f'<ul><li>Sandbags</li><li>Soup and bread for forty people</li></ul>{_p(4)}</div><div class="sidebar"><p>Sign up for our letter and never miss a story.</p>'
    f'{_RELATED}</div><div id="comments"><h3>Comments</h3><p>I live there and it was terrible, the water came up to the door.</p><p>Thanks!</p></div>'
    f'<div class="footer">Printed in the valley since 1950.</div></body>',
    f'<body><div class="cookie-notice"><p>We use cookies to improve your visit. By going on you agree to our terms.</p></div><div class="wrapper">'
    f'<div class="post" data-main><h1>Soup for all</h1>{_p(5, 3)}<div class="share" data-not>Share this story with your friends</div>{_p(1, 0)}</div>'
    f'<section class="comments"><div class="comment"><p>{_TEXT[1]} Well said, neighbour, and thank you for writing it down.</p></div></section></div></body>',
    f'<body><article data-main><header><h1>Luck is not a plan</h1></header><section>{_p(4, 3, 0)}</section><section><h2>Costs</h2>{_p(2, 5)}'
    f"<table><tr><td>Piers</td><td>2 of 9</td></tr></table></section><footer data-not>Filed under weather</footer></article>"
    f'<form><label>Your name</label><p>Send us your own pictures of the flood.</p></form><footer>{_MENU}</footer></body>',
    f'<body>{_p(0, 3, 5, mark=" data-main")}<p data-main>{_TEXT[4]}</p></body>',
    f'<body><div class="topbar">{_MENU}</div><div><div data-main><h1>Road closed</h1>{_p(0, 2, 1, 3)}<pre>Lower road: closed until Friday</pre></div></div>'
    f'<div class="related">{_RELATED}</div><div class="banner promo">Half price tickets for the summer concert, while they last.</div></body>',
    f'<body><nav>{_MENU}</nav><article data-main><h1>Two piers</h1>{_p(3, 2, 2, 1)}<div class="advert" data-not>Strong boots for wet days, now in all sizes.</div>'
    f'{_p(4, 0)}<section class="reader-comments" data-not><p>My grandfather built that bridge, and he would be proud today.</p></section></article></body>',
    f'<body><nav>{_MENU}</nav><main data-main><h1>What to pack</h1>{_p(5)}<ul><li>Dry socks</li><li>A torch with fresh batteries.</li><li>Water</li></ul>'
    f'<ol><li>Turn off the gas.</li><li>Lock the door</li></ol>{_p(1)}<div class="newsletter" data-not><p>Get our stories by mail every morning.</p></div></main>'
    f'<section id="comments"><h3>Comments</h3><ul><li><p>We used all of this last year.</p></li><li>Good list</li></ul></section></body>',
    f'<body><div class="nav">{_MENU}</div><div class="article" data-main><h2>Harbour wall</h2>{_p(0, 4)}<ul><li>North side: open</li><li>South side: closed</li></ul>'
    f'<div class="ad" data-not>Paint your boat in spring and save a third of the price.</div>{_p(3)}<div class="comments" data-not><h3>Replies</h3>'
    f'<div class="comment"><p>{_TEXT[5]} I was there and can only agree with every word of it.</p><p>Me too.</p></div></div></div>'
    f'<div class="notice"><p>This site will be down for an hour on Sunday night while we replace the servers.</p></div></body>',
    f'<body><header><h1>Valley Post</h1><p>News from the valley since 1950.</p></header><article data-main><h1>Ferry back in service</h1>{_p(2, 0, 5)}'
    f'<div class="related" data-not><h3>Related</h3>{_RELATED}</div><figure><figcaption>The ferry on Monday</figcaption></figure>{_p(1)}'
    f'<form data-not><p>Tell us what you think of the ferry.</p></form></article><aside><h3>Weather</h3><p>Rain until noon, then dry with a little sun.</p></aside></body>',
]
