"""Small made-up pages that teach which parts of a page are its main text.

``data-main`` opens main text and ``data-rest`` opens anything else; both hold
for all that an element contains, until the other one appears.
"""

PAGES = [
    """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><nav><ul><li><a href=/a>A</a></li>
    <li><a href=/b>B</a></li></ul></nav><div class="ad">Buy now</div><article data-main><h1>Head</h1><p>First words.</p>
    <p>More words.</p><ul><li>one</li><li>two</li></ul><blockquote>said</blockquote></article><footer>Rights</footer>
    </body></html>""",
    """<html><body><div class="cookie notice banner">We use cookies</div><div class="menu"><a href=/x>X</a></div>
    <main data-main><h1>Head</h1><div><p>Text here.</p><h2>Part</h2><p>Text there.</p></div>
    <aside data-rest class="related"><h3>Read also</h3><ul><li><a href=/y>Y</a></li></ul></aside>
    <table><tr><td>cell</td><td>cell</td></tr></table></main><footer class="footer">About</footer></body></html>""",
    """<html><body><div id="header" class="top">Name</div><div class="content post entry" data-main><h2>Head</h2>
    <p>Words of the story.</p><div class="promo sponsored advert" data-rest><p>Offer of the day</p></div>
    <p>Words go on.</p><pre>code</pre></div><div id="sidebar" class="widget"><p>Popular</p></div>
    <div id="comments" class="comment-list"><div class="comment"><p>I liked it.</p></div></div></body></html>""",
    """<html><body><article data-main><header data-rest><p>Home</p></header><h1>Head</h1><section><h2>Part</h2><p>Text.</p>
    </section><form data-rest class="newsletter subscribe"><p>Your mail</p><label>Mail</label></form><figure>
    <figcaption>A view</figcaption></figure><section data-rest class="comments responses"><h3>Comments</h3><div><p>So true</p>
    </div><article><p>Not so</p></article></section><footer data-rest><p>Tags</p></footer></article>
    <aside><p>Links</p></aside></body></html>""",
    """<html><body><form class="search login"><div>Find</div></form><ul class="nav breadcrumb"><li><a href=/>Home</a></li></ul>
    <article class="article story" data-main><h1>Head</h1><p>Text one.</p><p>Text two.</p><ol><li>step</li></ol>
    <div class="share social" data-rest><p>Share this</p></div><dl><dt>word</dt><dd>meaning</dd></dl>
    <div class="ads ad" data-rest>Cheap</div></article><div class="alert popup modal"><p>Sign up</p></div>
    <div class="copyright"><p>All rights</p></div></body></html>""",
    """<html><body><nav><div><p>Menu</p></div></nav><section class="main text body" data-main><h1>Head</h1><p>Text.</p>
    <div><p>Inner text.</p></div></section><section class="sidebar"><h3>More</h3><p>Teaser</p></section>
    <section class="warning notice"><p>Maintenance</p></section><footer><div><p>Contact</p></div></footer></body></html>""",
    """<html><body><nav><a href=/>Home</a></nav><article data-main><p>Text without a head.</p><div>More text.</div>
    <div class="notice cookie" data-rest>We use cookies</div><p>Text goes on.</p><div class="comments" data-rest><p>Me too</p>
    </div></article><footer>Rights</footer></body></html>""",
    """<html><body><header><h1>Site name</h1></header><article data-main><div>Text in a box.</div><aside data-rest><p>Aside</p></aside>
    <p>Text.</p><form data-rest><div>Vote</div><p>Your name</p></form></article><aside><h2>Newest</h2><p>Teaser</p></aside>
    </body></html>""",
    """<html><body><article data-main><p>Short text.</p><section id="comments" data-rest><article><h2>Reader</h2><p>No</p></article>
    <article class="comment"><p>Yes</p></article></section></article><div class="sidebar"><div><p>Tip</p></div></div></body></html>""",
    """<html><body><div class="header"><p>Site</p></div><article data-main><p>Only text.</p></article><div class="footer"><p>End</p>
    </div></body></html>""",
    # Pages without telling elements or names: only the length of the text and its links tell what is what.
    """<html><body><div><a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact</a></div><div data-main><h1>Head</h1>
    <p>The river rose again last night, and the people of the lower town carried their goods up to the old school.</p>
    <p>By noon the water stood a metre high in the market square. Nobody was hurt, the mayor said, but the bridge will stay
    closed until engineers have looked at its pillars, which may take them until the end of next week or longer.</p>
    <p>Rain is expected.</p></div><div>All rights reserved</div></body></html>""",
    """<html><body data-main><p data-rest><a href=/>Start</a> | <a href=/all>All pages</a></p><h1>Head</h1>
    <p>To sharpen a plane iron, first make its back flat on a coarse stone, then work the bevel on a finer one.</p>
    <h2>Part</h2><p>Hold it steady.</p><p>A burr along the whole edge shows that the bevel is done. Take it off on the back with
    two light strokes, and try the edge on the end of a soft board: it should cut clean shavings, not tear or crush the wood.</p>
    <p data-rest><a href=/prev>Back</a> <a href=/next>Next</a></p></body></html>""",
    """<html><body><div><div><p>Town paper</p></div><div><ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul></div>
    </div><div data-main><div>The museum has bought a clock that was built three hundred years ago by a pupil of its founder.</div>
    <div>It had stood in a barn, under sacks, since the family moved away. Two of its wheels are missing, and the keeper hopes to
    have them cut anew after drawings that were found in the town's archive some years ago.</div></div>
    <div><p>Write to us</p><p><a href=/terms>Terms</a></p></div></body></html>""",
    """<html><body><div class="cookie notice"><p>We and our partners store small files on your device to count visits, to
    remember your choices and to show you offers that may be of interest to you.</p></div><article data-main><p>Short text.</p>
    <div class="comments" data-rest><p>I have lived here for forty years and never saw the river that high, whatever the mayor
    may say about it now.</p></div></article><aside><p>Our newsletter brings you the best stories of the week each Friday
    morning, free of charge and without any obligation.</p></aside><footer><p>This site is run by a society of readers; all
    texts are the property of their authors and may not be copied without leave.</p></footer></body></html>""",
    """<html><body data-main><h1>Head</h1><p>The old mill stands where two brooks meet, a short walk south of the station.</p>
    <p>Its wheel was taken down in the war and never put back, but the stones are still there, and on the first Sunday of each
    month a miller shows how flour was made.</p><p>Children pay half.</p><p>Bring good shoes, for the path along the brook is
    wet in all seasons and has no rail.</p><div data-rest><a href=/map>Map</a> <a href=/trains>Trains</a></div></body></html>""",
    """<body data-main><div data-rest><a href=/>Home</a></div><h2>Head</h2>Soup needs time more than it needs meat, as every cook
    in the harbour will tell you. Start with onions, and let them go brown before anything else goes into the pot.<br><br>
    Then add water.<p>Salt comes last, since the broth grows stronger as it boils down over the course of the evening.</p>
    <p data-rest><a href=/soups>More soups</a></p></body>""",
    """<p data-main>Snow fell on the pass for three days, and the road was closed to all but the ploughs and the post.</p>
    <p data-main>On the fourth day the sun came out, and the first guests walked down to the village for bread.</p>""",
    """<html><body><table><tr><td><a href=/>Home</a><br><a href=/old>Older</a></td><td data-main><h1>Head</h1><p>Letters from the
    front took two weeks to reach the island, and some came after the men who had written them.</p><p>She kept them all.</p>
    </td></tr></table></body></html>""",
]
