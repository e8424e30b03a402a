"""Labelled pages from which the weights of the HTML extractor are learned.

Written for this purpose. `data-main="1"` marks main content and `data-main="0"` what is not, also
inside content.
"""

PAGES = [
    """<header data-main="0"><h1>The Daily Reader</h1><p>All the news</p></header>
    <nav data-main="0"><ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    <main><article data-main="1"><h1>River rises after a week of rain</h1><p>The river rose by two metres last night.</p>
    <div class="ad advert" data-main="0"><p>Buy new boots today</p></div><h2>What comes next</h2>
    <p>Helpers filled sacks with sand until the morning, and <a>the bridge</a> stays closed.</p>
    <blockquote>We have not seen this in years.</blockquote><ul><li>Keep away from the banks.</li><li>Follow the radio.</li></ul>
    <div class="share social" data-main="0"><a>Share</a><a>Print</a></div></article></main>
    <aside class="sidebar related" data-main="0"><h3>Most read</h3><ul><li><a>Ten quick soups</a></li></ul></aside>
    <section id="comments" class="comments" data-main="0"><h3>2 comments</h3><p>Great article, thank you very much for it!</p></section>
    <footer data-main="0"><p>Copyright. All rights reserved.</p></footer>""",
    """<div id="header" class="header" data-main="0"><span>My garden blog</span></div>
    <div id="menu" class="menu navigation" data-main="0"><a>Start</a> <a>About</a></div>
    <div class="cookie notice banner" data-main="0"><p>We use cookies to improve your visit.</p><button>Accept</button></div>
    <div id="content" class="content post entry" data-main="1"><h2>Planting beans in May</h2>
    <p>Beans like warm soil, so wait until the last frost is over.</p><p>Put three seeds into each hole and water them well.</p>
    <pre>depth: 3 cm</pre><table><tr><td>Row</td><td>40 cm</td></tr></table></div>
    <form class="newsletter subscribe" data-main="0"><p>Get our letter every week</p><label>Mail</label></form>
    <div class="comment reply" data-main="0"><p>I always start mine indoors, which works every year.</p></div>
    <div id="footer" class="footer" data-main="0"><p>Imprint and contact</p></div>""",
    """<nav class="breadcrumb breadcrumbs" data-main="0"><a>Shop</a> <a>Lamps</a></nav>
    <div role="main" class="main article body text story" data-main="1"><h1>How we test lamps</h1><p>Every lamp burns for a thousand hours.</p>
    <figure><figcaption>The test room</figcaption></figure><p>We then measure its light again.</p>
    <div class="promo sponsored sponsor" data-main="0"><p>This page is paid for by a maker of lamps.</p></div>
    <dl><dt>Lumen</dt><dd>The unit of light</dd></dl></div>
    <div class="popup modal alert warning" data-main="0"><p>Your browser is too old for this page.</p></div>
    <div role="complementary" class="widget tags ads advertisement" data-main="0"><p>Lamps from five coins</p></div>
    <div role="navigation" class="nav pagination pager" data-main="0"><a>1</a><a>2</a></div>
    <div role="contentinfo" class="copyright legal" data-main="0"><p>Prices include tax.</p></div>""",
    """<p data-main="1">A page may have no frame at all.</p><p data-main="1">Then its plain paragraphs are the text.</p>
    <h1 data-main="1">And so are headings</h1><div data-main="1">and blocks without a name.</div>
    <ul class="toc links" data-main="0"><li><a>Back</a></li><li><a>Next</a></li></ul><p data-main="1">Some text stands between.</p>
    <div class="login search signup" data-main="0"><form><p>Search this site</p></form></div>""",
]
