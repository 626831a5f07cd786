import numpy as np
import pytest

from tallygate.llm.language import LanguageFilters
from tallygate.llm.quality import QualityModel
from tallygate.llm.toxicity import ToxicityModel

MODELS = [
    ToxicityModel(np.array([3, 2**64 - 1], np.uint64), np.array([0.5, 20.0])),
    QualityModel((4.0,), (), np.zeros(3)),
    LanguageFilters(
        ("en", "français"), np.eye(2, dtype=np.uint8), np.array([0.1, 0.0])
    ),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_model_save_load_round_trip(spark, tmp_path, model):
    model.save(spark, str(tmp_path / "model.npz"))
    assert repr(type(model).load(spark, str(tmp_path / "model.npz"))) == repr(model)
