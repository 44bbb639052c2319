"""Licence, URL and language filters; all texts and URLs are made up for the test."""

import random

from crmpulse.llm.languages import fit_languages, identify_languages
from crmpulse.llm.licences import TEMPLATES, scan_licences
from crmpulse.llm.urls import ALLOWED_URLS, BLOCKED_URLS, chance, filter_urls, fit_urls, _parts


def test_licences_are_found_in_lines_and_blocks_and_not_in_prose(spark):
    long = TEMPLATES["MIT"][1].split()
    docs = [(1, "Some prose.\nlicensed under the APACHE license version 2.0\nMore prose."), (2, None), (3, ""), (4, "\n\n"), (5, "license"),
            (6, "Head\n\n" + "\n".join(" ".join(long[i:i + 9]) for i in range(0, len(long), 9)) + "\n\nTail"),
            (7, "The licence of the driver was under the seat, and the version of the story was free of charge."),
            (8, "Licensed under CC BY-NC 4.0."), (9, "Released under the MIT License.\nwords\nLicensed under CC BY 4.0.")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, licence int")
    got = {r.doc_id: (r.licence, [(n.licence, n.first_line, n.end_line) for n in r.notices]) for r in scan_licences(df).collect()}
    assert got == {1: ("Apache-2.0", [("Apache-2.0", 1, 2)]), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, []),
                   6: ("MIT", [("MIT", 2, 2 + -(-len(long) // 9))]), 7: (None, []), 8: ("CC-BY-NC-4.0", [("CC-BY-NC-4.0", 0, 1)]),
                   9: ("MIT", [("MIT", 0, 1), ("CC-BY-4.0", 2, 3)])}


def test_licences_in_mid_line_and_close_relatives(spark):
    before, after = "word " * 30, " more" * 30
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {"MIT": TEMPLATES["MIT"][1], "GPL-2.0": gnu.format("General Public License", "2"), "GPL-3.0": gnu.format("General Public License", "3"),
             "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
             "AGPL-3.0": gnu.format("Affero General Public License", "3"), "BSD-2-Clause": TEMPLATES.get("BSD-2-Clause", [""])[0],
             "BSD-3-Clause": TEMPLATES["BSD-3-Clause"][-1], "Apache-2.0": "Licensed under the Apache License, Version 2.0"}
    wrapped = {name: "\n".join(" ".join(t.split()[i:i + 7]) for i in range(0, len(t.split()), 7)) for name, t in texts.items()}
    docs = [(i, before + t + after) for i, t in enumerate(texts.values())] + [(i + 100, f"{before}\n{t}\n{after}") for i, t in enumerate(wrapped.values())]
    got = {r.doc_id: [n.licence for n in r.notices] for r in scan_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i + k: [name] for i, name in enumerate(texts) for k in (0, 100)}


def test_url_rules_and_odd_urls(spark):
    urls = ["http://a.NET/x", "https://www.Example.net/en/1?q", "https://example.net/de/", "http://example.com/de/5#a", "http://x.org/fr/", "http://x.net",
            "http://notnet/", "a/b://c.org/fr/?u=http://d.net/", None, "", "no scheme", "://", "http://sub.example.com/dex"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = [(r.host, r.path, r.rule) for r in filter_urls(df).orderBy("page_id").collect()]
    assert got == [("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"), ("example.com", "/de/5", "example.com/de/"),
                   ("x.org", "/fr/", "org/fr/"), ("x.net", "", None), ("notnet", "/", None), ("c.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("", "", None),
                   ("", "", None), ("sub.example.com", "/dex", None)]


def test_url_classifier_separates_held_out_urls():
    weights = fit_urls(BLOCKED_URLS[::2], ALLOWED_URLS[::2])
    right = [(chance(weights, *_parts(u)) >= 0.5) == bad for bad, urls in ((True, BLOCKED_URLS[1::2]), (False, ALLOWED_URLS[1::2])) for u in urls]
    assert sum(right) / len(right) >= 0.8


def test_url_classifier_on_hosts_outside_its_table():
    # Well-known ordinary sites, then unwanted ones with host names made up for the test.
    ordinary = """www.bbc.co.uk/news/science www.apache.org/licenses/ numpy.org/doc/stable/ www.harvard.edu/about/ www.nationalgeographic.com/animals/ www.smithsonianmag.com/history/
        www.cnn.com/world www.zeit.de/kultur/ www.lefigaro.fr/sciences/ www.repubblica.it/cronaca/ www.elmundo.es/deportes.html www.nzz.ch/wirtschaft www.asahi.com/articles/ www.cbc.ca/news/canada
        www.microsoft.com/en-us/windows www.apple.com/mac/ www.mozilla.org/firefox/ www.debian.org/releases/ ubuntu.com/tutorials www.oracle.com/java/ kubernetes.io/docs/home/ www.r-project.org/about.html
        www.cam.ac.uk/colleges www.berkeley.edu/research www.tum.de/studium www.epfl.ch/schools/ www.khanacademy.org/math/algebra www.coursera.org/learn/ www.jstor.org/stable/ scholar.google.com/citations
        www.louvre.fr/en/explore www.metmuseum.org/art/collection www.tate.org.uk/art/artists www.rijksmuseum.nl/en www.royalalberthall.com/tickets/ www.rottentomatoes.com/m/ www.discogs.com/artist/ www.wired.com/story/
        www.weather.gov/forecast www.epa.gov/water www.ema.europa.eu/en/medicines www.redcross.org/donate www.unicef.org/education www.worldbank.org/en/country www.oecd.org/economy/ www.imf.org/en/publications
        www.bbcgoodfood.com/recipes/ www.tripadvisor.com/restaurants www.nationalrail.co.uk/stations www.wolframalpha.com/examples/""".split()
    unwanted = """casinoparadise-bonus.com/ mega-slots-win.net/play www.grandcasino-online.org/en jackpot-city-slots.com/spin poker-room-bonus.net/ royal-bet-odds.com/live bettingkings.net/football casino-en-ligne-bonus.fr/
        pornhd-free.net/watch www.teen-porn-clips.com/video xxx-movies-tube.org/ sexcams-hot.com/girls free-adult-videos.net/ nude-webcams.com/chat singles-dating-sex.net/meet hotgirls-cams.com/live
        order-viagra-cheap.org/ cialis-online-pills.com/buy pharmacy-cheap-meds.net/order dietpills-online.com/ buy-tramadol-online.net/ cheap-pills-shop.org/order miracle-weightloss-pills.com/ viagra-discount.net/
        replica-rolex-shop.net/ cheap-gucci-replica.com/sale designer-replica-bags.org/ cheapsunglasses-outlet.com/ quick-payday-loans.org/apply instant-cash-loans.net/ badcredit-payday.com/ fastloans-approval.net/apply
        bitcoin-doubler.net/invest forex-profit-robot.com/ make-cash-fast.net/join earn-money-surveys.com/ free-iphone-winner.com/claim claim-your-prize.net/ lottery-prize-claim.org/winner free-giftcards-now.com/
        verify-paypal-account.com/login secure-bank-verify.net/update torrent-movies-free.org/download crack-keygen-download.com/ free-warez-torrents.net/ ads.popup-network.com/banner click-ads-tracker.net/pixel
        adserver-popunder.com/click buy-cheap-followers.net/ seo-backlinks-cheap.com/buy""".split()
    known = {_parts(u)[0] for u in [*BLOCKED_URLS, *ALLOWED_URLS]}
    assert len(ordinary) == len(unwanted) == 50 and not known & {_parts(u)[0] for u in ordinary + unwanted}
    weights = fit_urls(BLOCKED_URLS, ALLOWED_URLS)
    wrong = [u for bad, urls in ((True, unwanted), (False, ordinary)) for u in urls if (chance(weights, *_parts(u)) >= 0.5) != bad]
    assert len(wrong) <= 10, wrong


def test_languages_of_held_out_mixed_and_odd_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and of that with have this from they which".split(), "de": "der und die das nicht mit eine sich auf für".split(), "fr": "les des une dans pour que est avec sur être".split()}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    train = spark.createDataFrame([(i, say(lang, 30), lang) for i, lang in enumerate(list(words) * 30)] + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    model = fit_languages(train)
    rows = [(i, say(lang, 12), lang) for i, lang in enumerate(list(words) * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "123 $$", "und"), (103, say("de", 60) + " " + say("fr", 30), "de")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == lang == got[i].lang or lang == "und" == got[i].lang_pred for i, _, lang in rows + odd)
    assert set(got[103].lang_shares) == {"de", "fr"} and abs(got[103].score - 2 / 3) < 0.1 and got[100].score == 0
    nothing = identify_languages(train, fit_languages(train.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
