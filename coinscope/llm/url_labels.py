"""A small table of labelled addresses to train the URL filter on.

All addresses are made up.  ``UNWANTED`` lists link farms, spam shops,
gambling, adult, piracy and phishing pages; ``WANTED`` lists news, reference,
documentation, shops, public bodies, blogs and forums.
"""

UNWANTED = """
http://www.spam-links.example/cheap/watches
http://seo-spam.example.com/backlinks/buy
https://link-farm.example.net/directory/4411
http://farm-of-links.example/exchange/links.html
https://spamfarm.example.com/en/771
http://free-backlinks.example.org/submit?id=3
https://best-online-casino.example/bonus
http://casino-royal-slots.example.com/free-spins
https://www.slots-jackpot.example.net/play/poker
http://poker-bonus.example/no-deposit
https://betting-tips.example.com/win/jackpot
http://sports-bet.example.net/casino/roulette
https://hot-porn.example/videos/xxx
http://xxx-tube.example.com/porn/free
https://adult-cams.example.net/live/sex
http://sexy-dating.example.com/adult/chat
https://nude-pics.example/gallery/xxx
http://escort-girls.example.net/sex/city
https://cheap-viagra.example/buy/pills
http://pills-online.example.com/cialis/discount
https://pharmacy-no-prescription.example.net/viagra
http://weight-loss-pills.example/buy-now
https://replica-watches.example.com/cheap/rolex
http://cheap-handbags-outlet.example.net/replica
https://payday-loans-fast.example/apply-now
http://instant-cash-loans.example.com/payday
https://free-money-now.example.net/click/here
http://make-money-fast.example/click-here
https://warez-download.example.com/crack/serial
http://cracked-games.example.net/torrent/keygen
https://free-torrent-movies.example/download/crack
http://keygen-serial.example.com/warez
https://login-verify-account.example.net/bank/secure-update
http://secure-bank-login.example/verify/password
https://paypa1-account-verify.example.com/login
http://win-free-iphone.example.net/claim/prize
https://you-won-prize.example/claim
http://popup-ads.example.com/click/track
https://adserver-clicks.example.net/banner/popup
http://spammy-blog.example.org/tags/viagra-casino
https://www.spam-mail-lists.example.org/de/120/
http://m.casino-spiele.example.com/de/8.html
https://www.porn-films.example.org/fr/4410
http://www.spam-pages.example.com/es/77?page=3
https://blog.link-farms.example.net/en/5012#top
""".split()

WANTED = """
https://www.daily-news.example.com/world/2021/05/election-results.html
https://news.example.org/en/science/article-2231
http://www.city-times.example.net/politics/budget
https://evening-post.example.com/sports/football/match-report
https://en.encyclopedia.example.org/wiki/Photosynthesis
https://de.lexikon.example.org/wiki/Geschichte
http://dictionary.example.com/define/harbour
https://docs.example.org/en/latest/tutorial.html
https://developer.example.com/reference/api/strings
http://manual.example.net/install/linux
https://forum.example.org/t/how-to-fix-a-bicycle/1288
http://community.example.com/questions/4451/sorting-a-list
https://blog.gardening.example.com/2019/03/growing-tomatoes
http://blog.example.net/en/3391
https://m.travel.example.com/fr/paris/museums
https://www.recipes.example.org/soup/lentil.html
http://cooking.example.com/en/204/
https://www.university.example.edu/departments/physics
https://library.example.edu/catalogue/item/9912
http://school.example.org/timetable
https://www.ministry.example.gov/health/guidelines
https://council.example.gov/planning/applications/88
http://weather.example.org/forecast/monday
https://shop.example.com/products/garden-chair
https://www.bookstore.example.net/history/roman-empire
http://museum.example.org/exhibitions/painting
https://journal.example.org/volume/12/issue/3
https://papers.example.edu/abs/2104.0031
http://www.hospital.example.org/patients/visiting
https://radio.example.com/programme/morning
http://m.example.com/en/17040.html
https://www.example.net/de/2230/
https://blog.example.org/fr/8821#top
http://example.com/es/651?page=2
https://orchestra.example.org/season/concerts
http://hiking-trails.example.net/mountains/map
https://code.example.com/project/readme
https://parliament.example.gov/debates/2020/june
http://theatre.example.org/tickets
https://en.example.net/about/contact
https://research.example.edu/climate/data
http://history.example.org/en/9910
https://chess-club.example.com/lessons/openings
http://photography.example.net/landscape/tips
https://poetry.example.org/poems/autumn
http://railway.example.com/timetables/north
https://birds.example.org/species/heron
http://astronomy.example.edu/lectures/stars
https://letters.example.com/opinion/readers
http://festival.example.net/programme/2018
https://www.gazette.example.com/fr/4120
http://m.harbour-museum.example.org/de/93.html
https://www.choir.example.org/es/660?page=2
http://blog.woodwork.example.net/fr/12#top
https://m.botany.example.com/de/3071/
http://www.village-school.example.net/es/48
""".split()
