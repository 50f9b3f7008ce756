import pytest


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a Spark session and a corpus directory. The edge-case corpus uses large-scale plans."""
    session_fixture = "spark_at_scale" if request.param == "odd_corpus" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        request.param
    )
