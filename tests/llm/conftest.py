from tests.conftest import spark

__all__ = ["spark"]
