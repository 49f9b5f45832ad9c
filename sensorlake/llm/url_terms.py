"""Words that mark unwanted web addresses, by subject and in several languages.

A strict term marks an address by itself: it has hardly any other use. A soft term also stands in
ordinary addresses, though seldom beside another one of its subject. Everyday words such as money,
offer or drug are left out: they say nothing about an address. Terms are in lower case and are
matched as whole words."""

from __future__ import annotations

_STRICT = """
    bdsm blowjob blowjobs boobs bukkake camgirl camgirls camsex camwhore creampie cuckold cumshot cumshots cunnilingus
    deepthroat dildo dildos erotic erotica erotik erotika erotique escort escorte escorts fellatio femdom ficken
    footjob gangbang gloryhole handjob hardcoresex hentai jizz livesex milf milfs nsfw nutten porn pornhub porno
    pornographic pornography pornos pornstar pornstars redtube rimjob sexcam sexcams sexchat sexshop sextape sextoy
    sextoys sexvideo sexvideos shemale shemales striptease threesome titties upskirt xhamster xnxx xrated xvideos xxx
    youporn

    apuestas casino casinos freespins glucksspiel igaming kasino onlinecasino pokies slotmachine slotmachines
    sportsbook sportsbooks sportwetten togel tragamonedas videopoker

    cialis kamagra levitra potenzmittel viagra

    adfly clickbank crackz fakeid fullz keygen keygens linkbuilding linkfarm linkfarms paydayloan paydayloans
    pyramidscheme serialz warez
"""
_SOFT = {
    "sex": """
        adult amateur babe babes bondage busty cum dating erotico fetish fuck fucking girls hardcore hooker hookers hookup
        hookups horny incest kinky naked nude nudes nudity orgasm orgy panties prostitutes pussy putas sex sexe sexo
        sexual sexy sluts strippers sugardaddy swinger swingers taboo tits uncensored voyeur webcam whore whores x xx
    """,
    "gambling": """
        baccarat bet bets betting bingo blackjack bookie bookies bookmaker bookmakers craps free gambler gambling holdem
        jackpot jackpots juegos lotto payout poker punters roulette slot slots spins stakes sweepstakes tipster wager
        wagering wagers wetten
    """,
    "pills": """
        adderall alprazolam ambien amoxil anabolic ativan buy cheap clenbuterol clomid codeine diazepam enlargement
        erectile fentanyl hydrocodone klonopin kratom lorazepam modafinil oxycodone oxycontin percocet phentermine pill
        pills propecia sildenafil steroids tadalafil tramadol valium vardenafil vicodin xanax zolpidem zopiclone
    """,
    "money": """
        binary bitcoin cashback forex guaranteed instant kredit millionaire payday profit profits refinance replica
        replicas unsecured
    """,
    "abuse": """
        adserver backlinks botnet carding clickbait cloaking crack cracked cracks cvv darknet doorway farm hacked
        hackforums keylogger nulled phisher ponzi popunder serial spam spambot spammer spammers spamming stresser trojan
    """,
}
STRICT_TERMS = tuple(_STRICT.split())
SOFT_TERMS = {subject: tuple(terms.split()) for subject, terms in _SOFT.items()}
