"""URL filters: rules for hosts and paths first, then a classifier for the rest."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host and path of every rule.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: What to block, with invented host names: gambling, adult pages, pills, fakes, loans, prizes, pirated files, trackers and advertising.
BLOCKED_URLS = """
best-casino-bonus.com/slots www.royal-casino88.org/free-bonus onlinecasino-slots.com/casino casino-bonus-win.co.uk/slots lucky-slots-casino.com/free free-slots-win.net/bonus
poker-casino-bonus.de/play www.online-poker-win.com/poker poker-bet-cash.com/play sports-betting-odds.com/bet bet-bonus-365.net/odds mybetting-odds.org/bet
betting-tips-win.co.uk/free free-bet-offers.com/betting free-porn-videos.com/porn www.hot-porn-tube.org/sex porn-movies-sex.com/free xxx-porn-tube.fr/xxx
xxx-videos-free.com/sex hot-sex-videos.com/xxx adult-sex-cams.com/live free-sexcams-live.net/adult www.adult-dating-sex.com/singles hot-singles-dating.com/adult
hot-girls-cams.org/sex live-girls-sexcams.com/hot cheap-viagra-pills.com/buy buy-viagra-cialis.org/pills buy-cialis-cheap.com/viagra www.online-pharmacy-pills.com/buy
cheap-pharmacy-online.net/pills buy-pills-online.com/pharmacy diet-pills-fast.com/buy cheap-diet-pills.de/weightloss weightloss-pills-buy.com/diet replica-watches-cheap.com/rolex
cheap-replica-rolex.co.uk/watches www.replica-bags-outlet.com/cheap cheap-designer-bags.com/outlet replica-designer-sale.org/cheap cheap-outlet-sale.com/replica fast-payday-loans.com/cash
payday-cash-loans.net/fast www.instant-payday-loan.com/apply instant-cash-loan.org/payday fast-cash-loans.co.uk/instant badcredit-loans-fast.com/payday bitcoin-profit-robot.com/invest
crypto-profit-doubler.fr/bitcoin bitcoin-doubler-invest.com/profit forex-profit-robot.org/money make-money-fast.com/earn earn-money-online.net/cash www.earn-cash-fast.com/money
win-free-iphone.com/prize free-prize-winner.com/claim claim-free-giftcard.org/winner lottery-winner-prize.com/claim www.claim-prize-now.com/win free-giftcard-winner.de/prize
account-verify-login.com/secure secure-login-verify.net/account bank-account-verify.com/login paypal-verify-secure.org/login free-movies-torrent.com/download torrent-movies-download.co.uk/free
www.free-crack-software.com/keygen torrent-crack-free.org/download warez-torrent-download.com/crack ads.click-tracker.com/banner click-ads-network.com/pixel
adserver.banner-ads.net/click track.ads-pixel.com/click popup-ads-banner.com/ads pixel.adserver-click.org/track click.popup-adserver.com/ads ads.popunder-click.com/popup
buy-cheap-backlinks.com/seo cheap-seo-backlinks.org/buy buy-followers-cheap.com/likes cheap-likes-followers.net/buy
""".split()
#: What to allow: public sites that people know, of many kinds and countries.
ALLOWED_URLS = """
en.wikipedia.org/wiki/Photosynthesis fr.wikipedia.org/wiki/Lyon commons.wikimedia.org/wiki/Category:Maps www.wikidata.org/wiki/Q42 www.britannica.com/science/gravity-physics www.gutenberg.org/ebooks/1342
archive.org/details/texts www.loc.gov/collections/ www.bl.uk/manuscripts/ www.nypl.org/research openlibrary.org/works/ www.worldcat.org/title/
github.com/apache/spark gitlab.com/explore stackoverflow.com/questions/11227809/ docs.python.org/3/library/itertools.html pypi.org/project/numpy/ www.kernel.org/doc/html/latest/
developer.mozilla.org/en-US/docs/Web/HTML www.rust-lang.org/learn go.dev/doc/effective_go www.postgresql.org/docs/current/sql.html news.ycombinator.com/item www.w3.org/TR/xml/
www.nytimes.com/section/world www.theguardian.com/environment/2023/may/01/rivers www.reuters.com/markets/europe/ www.lemonde.fr/planete/article/2022/ www.spiegel.de/wissenschaft/natur/ elpais.com/cultura/
www.npr.org/sections/health/ www.aljazeera.com/news/2021/ www.washingtonpost.com/politics/ www.dw.com/en/science/ www.economist.com/finance-and-economics/ www.latimes.com/california/story
www.nature.com/articles/s41586-020-2649-2 www.science.org/doi/10.1126/ arxiv.org/abs/1706.03762 pubmed.ncbi.nlm.nih.gov/31978945/ www.pnas.org/content/ journals.plos.org/plosone/article
www.mit.edu/research/ www.stanford.edu/academics/ www.ox.ac.uk/admissions/undergraduate www.ethz.ch/en/studies.html www.sorbonne-universite.fr/formations ocw.mit.edu/courses/mathematics/
www.nasa.gov/missions/ www.esa.int/Science_Exploration www.noaa.gov/weather www.usgs.gov/programs/earthquake-hazards www.cdc.gov/flu/about/ www.who.int/news-room/fact-sheets
www.gov.uk/renew-driving-licence www.irs.gov/forms-instructions europa.eu/european-union/ www.bundestag.de/parlament www.service-public.fr/particuliers www.un.org/en/about-us
www.amazon.com/books/ www.ebay.co.uk/itm/ www.ikea.com/de/de/cat/betten/ www.etsy.com/listing/ www.target.com/c/kitchen www.lego.com/en-us/themes
www.allrecipes.com/recipe/soup www.bonappetit.com/recipes/ www.seriouseats.com/bread www.chefkoch.de/rezepte/ www.marmiton.org/recettes/ cooking.nytimes.com/recipes/
www.youtube.com/watch vimeo.com/channels/ www.imdb.com/title/tt0068646/ open.spotify.com/album/ www.goodreads.com/book/show/ www.reddit.com/r/askhistorians/comments/
www.bankofengland.co.uk/monetary-policy www.chase.com/personal/checking www.visa.com/support/ www.paypal.com/us/home www.mayoclinic.org/diseases-conditions/asthma www.nhs.uk/conditions/
www.lonelyplanet.com/italy/rome www.booking.com/hotel/ www.bahn.de/fahrplan www.sncf-connect.com/train www.openstreetmap.org/node/ www.metoffice.gov.uk/weather/forecast
www.espn.com/soccer/team www.fifa.com/tournaments www.chess.com/lessons www.olympics.com/en/sports/ johnsgarden.wordpress.com/2015/04/tomatoes travelnotes.blogspot.com/2012/09/lisbon.html
www.php.net/manual/en/ sourceforge.net/projects/ www.behance.net/gallery/ www.slideshare.net/presentation researchgate.net/publication/ askubuntu.com/questions/ www.asp.net/learn
medium.com/design/ academic.oup.com/journals blog.cloudflare.com/tag/networks support.google.com/maps/answer help.dropbox.com/sync m.imdb.com/chart/top learn.microsoft.com/en-us/dotnet/ dictionary.com/browse/theory
thesaurus.com/browse/bright wordreference.com/es/ forum.arduino.cc/t/ blogs.scientificamerican.com/observations/ weather.com/today tumblr.com/tagged/photography speedtest.net/about battle.net/support slashdot.org/story
""".split()
SLOTS, ROUNDS, RATE, SHRINK = 1 << 14, 5000, 2.0, 1e-4


def features(host: str, path: str) -> np.ndarray:
    """Slots of the distinct groups of three to five characters of host, without a leading ``www.``, and path."""
    grams = {f"{side}{text[i:i + n]}" for side, text in (("h", f"^{host.removeprefix('www.')}$"), ("p", f"^{path}$")) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.fromiter((xxhash.xxh3_64_intdigest(g.encode("utf-8", "surrogatepass")) % SLOTS for g in grams), np.int64, len(grams))


def fit_urls(blocked: Iterable[str], allowed: Iterable[str]) -> np.ndarray:
    """Weights of a logistic regression on labelled ``host/path`` strings, the last one the constant."""
    rows = [(features(*_parts(url)), label) for label, urls in ((1.0, blocked), (0.0, allowed)) for url in urls]
    x = np.zeros((len(rows), SLOTS + 1))
    for row, (slots, _) in zip(x, rows):
        row[slots] = 1 / np.sqrt(max(1, len(slots)))
        row[-1] = 1
    # Weights stay sums of rows, so descent only needs the share of each row and the products between rows.
    y, shares, products = np.array([label for _, label in rows]), np.zeros(len(rows)), x @ x.T
    for _ in range(ROUNDS):
        shares -= RATE * ((1 / (1 + np.exp(-products @ shares)) - y) / len(y) + SHRINK * shares)
    return shares @ x


def _parts(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("/")
    return host, slash + path


def chance(weights: np.ndarray, host: str, path: str) -> float:
    """Probability that a page should be blocked."""
    slots = np.unique(features(host, path))
    return float(1 / (1 + np.exp(-(weights[slots].sum() / np.sqrt(max(1, len(slots))) + weights[-1]))))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest rule that fits a host or its parent domains and begins the path, as a struct; else null."""
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*[F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
                               F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in longest],
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES,
                blocked: Iterable[str] = BLOCKED_URLS, allowed: Iterable[str] = ALLOWED_URLS) -> DataFrame:
    """page_id, host, path, rule, verdict and chance (of being blocked by the classifier) of every page.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path from there to ``?``, ``#`` or the end.
    Both are empty for null and for URLs without ``://``.  A fitting rule
    decides; elsewhere the classifier blocks at a chance of one half or more,
    and allows pages without a host.  Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit_urls(blocked, allowed))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    @F.pandas_udf("double")
    def blocked_chance(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([chance(shared.value, h, p) if h else 0.0 for h, p in zip(host, path)], dtype="float64")

    parts = pages.select("page_id", F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))
    judged = parts.withColumns({"fit": matching_rule(F.col("host"), F.col("path"), rules), "chance": blocked_chance("host", "path")})
    return judged.select("page_id", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", F.when(F.col("chance") >= 0.5, "block").otherwise("allow")).alias("verdict"), "chance")
