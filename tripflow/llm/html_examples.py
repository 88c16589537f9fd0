"""Invented page fragments that train the main-text classifier: a list of
pages, each a list of (is main text, HTML)."""

LABELLED_PAGES = [
    [
        (False, '<header><a href="/">The Harbour Post</a></header>'),
        (False, '<nav><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>'),
        (True, "<article><h1>Ferry returns after repairs</h1></article>"),
        (True, "<article><p>The old ferry crossed the bay again on Monday, three weeks after it had been taken out "
               "of service for repairs to its engine.</p><p>It was full.</p></article>"),
        (False, '<div class="ad">Buy new boots today and save on every single pair in our autumn sale.</div>'),
        (True, "<article><p>Tickets cost the same as before, said the harbour master, who expects a busy "
               "season.</p><p>More on Friday.</p></article>"),
        (False, '<div class="comments"><p>I was on board and it was a lovely trip, thank you to the whole crew!</p>'
                "<p>Me too.</p></div>"),
        (False, "<footer><p>&copy; The Harbour Post. All rights reserved by the publisher.</p></footer>"),
    ],
    [
        (False, '<div id="cookie-notice"><p>We use cookies to improve our site. By reading on you agree to their '
                "use on this and other pages.</p></div>"),
        (False, '<div><a href="/a">Home</a> <a href="/b">Recipes</a> <a href="/c">About us</a></div>'),
        (True, "<div><h1>Bread in one hour</h1></div>"),
        (True, "<div><p>Mix the flour with warm water, salt and yeast, and knead the dough for ten minutes until it "
               "is smooth and no longer sticks to the bowl.</p></div>"),
        (True, "<div><p>Let it rest under a cloth, shape two loaves and bake them in a hot oven until the crust "
               'sounds hollow; see also <a href="/r">rye bread</a>.</p></div>'),
        (False, '<div><a href="/1">Ten soups for cold days</a></div><div><a href="/2">How to keep herbs</a></div>'),
        (False, '<form><p>Leave your address and get one recipe every week.</p><button>Send</button></form>'),
    ],
    [
        (False, '<aside><h2>Most read</h2><p>The mayor opens a new bridge over the river after years of work.</p>'
                "</aside>"),
        (True, "<main><h2>Why leaves turn red</h2><p>In autumn trees stop making the green pigment that feeds them "
               "all summer, and other colours that were there all along begin to show.</p></main>"),
        (True, "<main><ul><li>Maple</li><li>Red oak</li></ul></main>"),
        (True, "<main><p>Cold nights help.</p></main>"),
        (False, '<ul class="menu"><li>Contact</li><li>Imprint</li></ul>'),
    ],
    [
        (False, '<table><tr><td><a href="/x">Start</a></td><td><a href="/y">Archive</a></td></tr></table>'),
        (True, "<p>My first week in the mountains was colder than I had planned for, and the hut had no stove, so "
               "we cooked outside in the snow.</p>"),
        (True, "<p>On the third day the sun came out and we could finally see the whole valley below us, with the "
               "lake and the two villages.</p>"),
        (False, '<p><a href="/old">Older posts</a></p>'),
    ],
    [
        (True, "<article><header><h1>A short history of the kite</h1></header></article>"),
        (False, '<article><div class="share"><span>Send this page to all of your friends and tell them what you '
                "think about it, every day and on every network.</span></div></article>"),
        (True, "<article><p>Kites were flown long before there was paper, with sails of silk and frames of split "
               "bamboo.</p><p>They carried lines, lights and letters.</p></article>"),
        (False, '<article><aside><p>Our shop sells kites of all sizes, for beginners and for people who have flown '
                "them for years.</p></aside></article>"),
        (False, '<article><section class="comments"><p>Great read.</p><p>My grandfather built kites like these in '
                "his kitchen, and we flew them on the beach all summer long.</p></section></article>"),
    ],
    [
        (False, '<div><a href="/">Start</a></div><div>Search</div><div>Log in</div><div><a href="/m">Map</a></div>'),
        (True, "<div>The village lies at the end of a narrow road that follows the river for most of its way through "
               "the hills.</div><div>Nobody hurries here.</div><div>In the morning the baker opens first, then the "
               "post office, and by nine the square is full of people who talk about the weather.</div>"),
        (False, '<div><a href="/t">Terms</a></div><div>Version 2</div><div><a href="/p">Privacy</a></div>'),
    ],
    [
        (False, '<div class="logo"><a href="/">Valley Walks</a></div>'),
        (True, "<div><h1>Over the pass in May</h1><p>The path was still under snow above the last farm, so we went "
               "slowly and kept to the stones that stood out.</p><p>Nobody spoke.</p><p>From the top we saw the lake, "
               "the church and the train that would take us home again in the evening.</p><p>We ran.</p><p>Two hours "
               "later we sat in the inn by the station with soup and bread, and our boots dried by the fire.</p></div>"),
        (False, '<div><a href="/w">All walks</a></div><div>Page 3</div>'),
    ],
]
