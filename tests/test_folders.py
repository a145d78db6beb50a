from unittest import mock

from py4j.java_gateway import JavaMember

from feedweir.sources.folders import Folder


def test_listing_preserves_special_characters_in_names(spark, tmp_path):
    names = ["a, b", "date=2024-03-01", "é %20+", "two\nlines", "_written", "batch@0"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == sorted(names)
    assert folder.names("date=*") == ["date=2024-03-01"]
    assert (
        folder.names("absent")
        == folder.names("absent*")
        == (folder / "absent").names()
        == []
    )


def test_listing_uses_bounded_number_of_py4j_calls(spark, tmp_path):
    for i in range(300):
        (tmp_path / str(i)).touch()
    with mock.patch.object(
        JavaMember, "__call__", autospec=True, side_effect=JavaMember.__call__
    ) as py4j_spy:
        assert len(Folder(spark, str(tmp_path)).names()) == 300
    assert py4j_spy.call_count < 10
