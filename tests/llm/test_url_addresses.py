"""The vocabulary of URL terms on ordinary and on unwanted addresses. All paths are made up."""

from __future__ import annotations

from sensorlake.llm.urls import is_unwanted

ORDINARY = """
https://www.usda.gov/farm-loans
https://www.nhs.uk/medication/pain-drugs
https://www.cdc.gov/healthy-weight/losing-weight/index.html
https://www.fda.gov/drugs/generic-drugs/facts
https://www.mayoclinic.org/drugs-supplements/testosterone/description
https://medlineplus.gov/druginfo/meds/a682878.html
https://www.webmd.com/sexual-health/condom-advice
https://www.plannedparenthood.org/learn/teens/sex/safe-sex
https://www.breastcancer.org/treatment/surgery/breast-reconstruction
https://www.cancer.org/cancer/types/anal-cancer.html
https://www.nature.com/articles/muscle-mass-and-mature-adults
https://en.wikipedia.org/wiki/Penis_gourd
https://en.wikipedia.org/wiki/Sex_and_the_City
https://en.wikipedia.org/wiki/Money_(Pink_Floyd_song)
https://en.wikipedia.org/wiki/Dice_roll_odds
https://www.irs.gov/credits-deductions/earned-income-tax-credit
https://www.consumerfinance.gov/ask-cfpb/credit-card-debt/
https://studentaid.gov/understand-aid/types/loans/interest-rates
https://www.bankofengland.co.uk/monetary-policy/interest-rates
https://www.investopedia.com/terms/p/profit-and-income.asp
https://www.moneysavingexpert.com/deals/cheap-flights-offers
https://www.which.co.uk/reviews/mortgage/cash-bonus
https://www.kayak.com/cheap-flights/discount-fares
https://www.target.com/c/toys-deals/sale
https://www.ikea.com/gb/en/offers/free-delivery/
https://www.patagonia.com/shop/outlet-sale-mens
https://www.barnesandnoble.com/gift-cards/discount
https://www.etsy.com/market/luxury_gift_box
https://www.nytimes.com/2020/01/12/business/cash-crypto-bitcoin.html
https://www.theguardian.com/money/2019/jun/01/mortgage-loan-advice
https://www.bbc.com/sport/football/winners-and-winning-goals
https://www.bbc.co.uk/news/uk-national-lottery-winner
https://www.nobelprize.org/prizes/physics/winners
https://www.pulitzer.org/prize-winners-by-year
https://www.espn.com/nba/odds-of-winning-title
https://www.chess.com/play/computer-win-prizes
https://www.pokemon.com/us/play-games/win-prizes
https://www.dicebreaker.com/games/board-game-dice-slots
https://www.arduino.cc/expansion-slots-chips
https://www.intel.com/content/chips/memory-slots.html
https://github.com/torvalds/linux/issues/tracking
https://github.com/django/django/security/exploit-report
https://github.com/nginx/proxy/traffic-redirect
https://docs.python.org/3/library/webbrowser.html
https://docs.aws.amazon.com/redirect/proxy-traffic.html
https://www.cloudflare.com/learning/bots/what-is-a-bot
https://www.cloudflare.com/learning/ddos/malware-botnet/
https://www.ubuntu.com/download/torrents
https://www.libreoffice.org/download/downloads
https://www.gimp.org/downloads/links.html
https://www.fbi.gov/scams-and-safety/common-scams/phishing
https://consumer.ftc.gov/articles/free-trial-scams
https://www.actionfraud.police.uk/phishing-scam-alerts
https://support.google.com/mail/answer/spam-phishing
https://support.apple.com/unlock-iphone/serial-number
https://support.microsoft.com/windows/track-changes-links
https://www.strava.com/athletes/followers/track
https://www.worldathletics.org/track/fast-relay
https://www.mlb.com/player/fast-pitch-strip
https://www.allrecipes.com/recipe/hot-chicks-salad
https://www.allrecipes.com/recipe/dirty-rice-hot-sauce
https://www.bbcgoodfood.com/recipes/exotic-mature-cheddar
https://www.seriouseats.com/chicken-breasts-hot-honey
https://www.bonappetit.com/recipe/naked-breast-of-duck
https://www.poultrykeeper.com/hens-cocks-and-chicks/
https://www.thekennelclub.org.uk/bitch-in-heat/mature-dogs
https://www.donkeysanctuary.org.uk/adult-ass-care
https://www.rspb.org.uk/birds/great-tits-and-blue-tits
https://www.allaboutbirds.org/guide/Bushtit/adult-male
https://www.audubon.org/field-guide/bird/mature-bald-eagle
https://www.tate.org.uk/art/naked-and-nude
https://www.metmuseum.org/art/collection/reclining-nude
https://www.moma.org/collection/works/nude-descending
https://www.imdb.com/title/tt0120338/adult-cast
https://www.rottentomatoes.com/m/dirty_dancing
https://www.netflix.com/title/love-lust-and-money
https://www.spotify.com/playlist/hot-hits-singles
https://www.billboard.com/charts/hot-100-singles
https://www.goodreads.com/book/show/desire-and-dating
https://www.penguin.co.uk/books/young-adult/romance
https://www.gutenberg.org/ebooks/search/rich-and-poor
https://www.scholastic.com/kids/games/free-prizes
https://www.coursera.org/learn/investment-risk
https://ocw.mit.edu/courses/income-and-investment
https://www.khanacademy.org/math/probability/dice-odds
https://www.edx.org/learn/trading-investment
https://www.worldbank.org/en/topic/debt/credit-risk
https://www.imf.org/external/pubs/income-debt.htm
https://ec.europa.eu/info/business/income-credit_en
https://www.gov.uk/income-tax-credits/offers
https://www.gov.uk/cannabis-medication-licence
https://www.drugabuse.gov/drug-topics/steroids
https://www.dea.gov/factsheets/fentanyl-drug-facts
https://www.drugs.com/tips/lorazepam-patient-tips
https://www.samaritans.org/talk-to-us/chat-lonely
https://www.relate.org.uk/sex-and-intimate-life
https://www.scarleteen.com/masturbation-questions
https://www.swimoutlet.com/bikini-for-adults
https://www.marksandspencer.com/lingerie/bras
https://www.decathlon.co.uk/muscle-massage
https://www.gnc.com/herbal-supplements
https://www.hollandandbarrett.com/diet/slimming
https://www.boots.com/pharmacy/prescription-service
https://www.walgreens.com/pharmacy/refill
https://www.cvs.com/pharmacy/prescription/refill
https://www.explore.org/livecams/webcam-of-bears
https://www.earthcam.com/usa/webcam/cams
https://www.surfline.com/surf-cams/hot-spots
https://www.farmersalmanac.com/farm-links
https://www.lego.com/kids/free-downloads
https://www.wwf.org.uk/adopt/gift-a-snow-leopard
https://www.redcross.org/donate/gift-money
https://www.oxfam.org.uk/shop/gift-vouchers
https://www.sap.com/products/credit-risk.html
https://www.hubspot.com/marketing/seo-traffic-links
https://moz.com/learn/seo/backlinks
https://ads.google.com/home/click-traffic
https://www.mozilla.org/firefox/ads-and-trackers
""".split()
UNWANTED = """
http://www.spam-farm.example.com/en/1
http://free-porn-tube.test/videos/12
http://hot-sex-chat.test/live
http://nude-webcam-girls.test/
http://sexy-naked-babes.test/gallery
http://horny-singles-hookup.test/
http://adult-sex-dating.test/join
http://best-online-casino.test/bonus
http://poker-roulette-jackpot.test/
http://slots-jackpot.test/free-spins
http://sports-betting-bookmaker.test/tips
http://blackjack-baccarat.test/play
http://cheap-viagra.test/order
http://xanax-tramadol.test/no-prescription
http://buy-oxycodone.test/cheap-pills
http://discount-pharmacy.test/phentermine-pills
http://weight-loss.test/slimming-pills/diet-pills
http://payday-loan-fast.test/instant-cash
http://payday-cash.test/bad-credit/guaranteed
http://replica-watches.test/cheap-replicas
http://forex-bitcoin-profit.test/
http://guaranteed-profits.test/binary-trading
http://warez-cracks.test/dl
http://photoshop-crack.test/serial
http://keygen.test/windows
http://backlinks-seo-spam.test/buy
http://phisher.test/cvv-carding
http://stresser-botnet.test/rent
http://incest-taboo.test/
http://busty-milf.test/
http://escort-agency.test/city
http://fetish-bondage.test/pics
""".split()


def test_ordinary_addresses_pass():
    blocked = [url for url in ORDINARY if is_unwanted(url)]
    assert len(ORDINARY) >= 100 and len(blocked) <= 0.02 * len(ORDINARY), blocked


def test_unwanted_addresses_are_blocked():
    passed = [url for url in UNWANTED if not is_unwanted(url)]
    assert len(passed) <= 0.15 * len(UNWANTED), passed
