"""Hand-built documents, made up for these tests, with the results the sequential model must give."""

from __future__ import annotations

import sequential_model as M


def test_player_types_come_from_the_marker_or_the_earliest_evidence():
    assert M.player_type({"player_type": "Hitter", "stats": {"espn": {"ros": {"ERA": 1}}}}) == "batter"
    assert M.player_type({"player_type": "unknown", "stats": {"espn": {"projections": {"HR": 1}, "last_7_games": {"ERA": 1}},
                                                              "savant": {"all": {"AB": 3}}}}) == "pitcher"
    assert M.player_type({"stats": {"savant": {"all": {"ERA": 3, "AB": 3}}}}) == "batter"
    assert M.player_type({"stats": []}) == "pitcher"


def test_slots_are_read_from_objects_and_lists():
    doc = {"bench": {"player_id": 3, "lineup_slot": None}, "sp": [None, {}, {"player_id": 2}, {"player_id": "4"}],
           "c": {"player_id": 1, "lineup_slot": "UTIL"}, "owners": [{"player_id": 9}]}
    assert [(order, slot) for order, _, _, slot in M.document_slots(7, doc)] == [((7, 0, 0), "UTIL"), ((7, 7, 2), "SP")]


def test_matchup_results_of_byes_and_both_sides():
    assert M.matchup_results({"team1_id": 5, "is_bye_week": True, "team1_categories": [{"category": "HR"}]}) == [(5, "BYE", None, "BYE")]
    played = {"team1_id": 5, "team2_id": 6, "team2_categories": [{"category": "HR", "value": 2, "result": "LOSS"}],
              "team1_categories": [{"category": None}, {"category": "HR", "value": "x"}]}
    assert M.matchup_results(played) == [(5, "HR", None, None), (6, "HR", 2.0, "LOSS")]
