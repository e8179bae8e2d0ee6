"""Declarative run description: what to fetch, which features, scores and profiles to compute.

A manifest is a plain mapping (usually loaded from YAML) with four sections:

``fetch``    dataset -> {base_url, periods, filename_template containing '{period}'}
``feature``  {group_keys: [...], feature_registry: {dataset: {name: {method, args, adjustment}}}}
``score``    name -> {type: zscore, args: {feature}, adjustment: [invert, coalesce]}
``profile``  (or ``profiles``) name -> {score column: weight, description: text}

The functions here turn those sections into frozen specs and validate them before any
data is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from cohortrank.functions.flags import CREDIT_CLASSES


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    method: str
    args: tuple = ()
    adjustments: tuple[str, ...] = ()
    description: str = ""


@dataclass(frozen=True)
class ScoreSpec:
    name: str
    feature: str
    type: str = "zscore"
    adjustments: tuple[str, ...] = ()
    description: str = ""


@dataclass(frozen=True)
class ProfileSpec:
    name: str
    weights: tuple[tuple[str, float], ...]
    description: str = ""


@dataclass(frozen=True)
class DatasetFetch:
    name: str
    base_url: str
    periods: tuple[str, ...]
    filename_template: str

    def file_name(self, period: str) -> str:
        return self.filename_template.format(period=period)


@dataclass(frozen=True)
class Manifest:
    group_keys: tuple[str, ...] = ()
    features: Mapping[str, tuple[FeatureSpec, ...]] = field(default_factory=dict)
    scores: tuple[ScoreSpec, ...] = ()
    profiles: tuple[ProfileSpec, ...] = ()
    fetch: tuple[DatasetFetch, ...] = ()


def _as_tuple(v: Any) -> tuple:
    if v is None:
        return ()
    if isinstance(v, (list, tuple)):
        return tuple(tuple(x) if isinstance(x, list) else x for x in v)
    return (v,)


def parse_features(registry: Mapping[str, Any]) -> tuple[FeatureSpec, ...]:
    specs = []
    for name, body in (registry or {}).items():
        body = body or {}
        specs.append(
            FeatureSpec(
                name=name,
                method=str(body.get("method", "")),
                args=_as_tuple(body.get("args")),
                adjustments=tuple(_as_tuple(body.get("adjustment"))),
                description=str(body.get("description", "") or ""),
            )
        )
    return tuple(specs)


def parse_scores(section: Mapping[str, Any]) -> tuple[ScoreSpec, ...]:
    specs = []
    for name, body in (section or {}).items():
        body = body or {}
        args = body.get("args") or {}
        specs.append(
            ScoreSpec(
                name=name,
                feature=str(args.get("feature", "")),
                type=str(body.get("type", "")),
                adjustments=tuple(_as_tuple(body.get("adjustment"))),
                description=str(body.get("description", "") or ""),
            )
        )
    return tuple(specs)


def profile_section(cfg: Mapping[str, Any]) -> Mapping[str, Any]:
    """The profile mapping of a manifest: ``profile`` first, then ``profiles``, else the mapping itself."""
    if "profile" in cfg:
        return cfg["profile"] or {}
    if "profiles" in cfg:
        return cfg["profiles"] or {}
    return cfg


def parse_profiles(section: Mapping[str, Any]) -> tuple[ProfileSpec, ...]:
    specs = []
    for name, body in (section or {}).items():
        body = dict(body or {})
        description = str(body.pop("description", "") or "")
        weights = []
        for metric, w in body.items():
            if isinstance(w, bool) or not isinstance(w, (int, float)):
                continue
            weights.append((str(metric), float(w)))
        specs.append(ProfileSpec(name=name, weights=tuple(weights), description=description))
    return tuple(specs)


def parse_fetch(section: Mapping[str, Any]) -> tuple[DatasetFetch, ...]:
    out = []
    for name, body in (section or {}).items():
        out.append(
            DatasetFetch(
                name=name,
                base_url=str(body.get("base_url", "")),
                periods=tuple(str(p) for p in body.get("periods", []) or []),
                filename_template=str(body.get("filename_template", "")),
            )
        )
    return tuple(out)


def parse_manifest(cfg: Mapping[str, Any]) -> Manifest:
    feature = cfg.get("feature") or {}
    registry = feature.get("feature_registry") or {}
    return Manifest(
        group_keys=tuple(feature.get("group_keys") or ()),
        features={ds: parse_features(body) for ds, body in registry.items()},
        scores=parse_scores(cfg.get("score") or {}),
        profiles=parse_profiles(profile_section({k: v for k, v in cfg.items() if k in ("profile", "profiles")}))
        if ("profile" in cfg or "profiles" in cfg)
        else (),
        fetch=parse_fetch(cfg.get("fetch") or {}),
    )


def load_manifest(path: str) -> dict:
    """Read a YAML manifest into a plain mapping."""
    import yaml

    with open(path, encoding="utf-8") as fh:
        return yaml.safe_load(fh) or {}


def _periods_2025() -> list[str]:
    return [f"2025{m:02d}" for m in range(1, 13)]


# The shipped fund-ranking manifest: twelve months of holdings and daily quotas,
# eight holdings features per fund, name and fetch date, six cohort z-scores and
# three investor profiles.
SHIPPED_MANIFEST: dict = {
    "fetch": {
        "cda": {
            "base_url": "https://dados.cvm.gov.br/dados/FI/DOC/CDA/DADOS/",
            "periods": _periods_2025(),
            "filename_template": "cda_fi_{period}.zip",
        },
        "cotas": {
            "base_url": "https://dados.cvm.gov.br/dados/FI/DOC/INF_DIARIO/DADOS/",
            "periods": _periods_2025(),
            "filename_template": "inf_diario_fi_{period}.zip",
        },
    },
    "feature": {
        "group_keys": ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "reference_date"],
        "feature_registry": {
            "cda": {
                "patrimonio_liq": {"method": "max", "args": ["VL_PATRIM_LIQ"],
                                   "description": "Largest reported net asset value."},
                "log_aum": {"method": "max", "args": ["VL_PATRIM_LIQ"], "adjustment": ["log"],
                            "description": "ln(1 + largest net asset value)."},
                "total_posicao": {"method": "sum", "args": ["VL_MERC_POS_FINAL"],
                                  "description": "Sum of the market value of all positions."},
                "n_ativos": {"method": "nunique", "args": ["CD_ATIVO"],
                             "description": "Number of distinct assets."},
                "n_emissores": {"method": "nunique", "args": ["CPF_CNPJ_EMISSOR"],
                                "description": "Number of distinct issuers."},
                "credito_share": {"method": "credito_share_feature_fn", "args": [list(CREDIT_CLASSES)],
                                  "adjustment": ["clip"],
                                  "description": "Value-weighted share of credit instruments."},
                "related_party_share": {"method": "related_party_share_feature_fn", "adjustment": ["clip"],
                                        "description": "Value-weighted share of related-party issuers."},
                "issuer_hhi": {"method": "hhi_feature_fn", "adjustment": ["clip", "coalesce"],
                               "description": "Herfindahl-Hirschman index of issuer weights."},
            },
            "cotas": {},
        },
    },
    "score": {
        "size_score": {"type": "zscore", "args": {"feature": "log_aum"}},
        "diversification_score": {"type": "zscore", "args": {"feature": "n_ativos"}},
        "issuer_diversification_score": {"type": "zscore", "args": {"feature": "n_emissores"}},
        "credit_risk_score": {"type": "zscore", "args": {"feature": "credito_share"}, "adjustment": ["invert"]},
        "governance_risk_score": {"type": "zscore", "args": {"feature": "related_party_share"},
                                  "adjustment": ["invert"]},
        "concentration_risk_score": {"type": "zscore", "args": {"feature": "issuer_hhi"},
                                     "adjustment": ["invert"]},
    },
    "profile": {
        "conservative": {
            "description": "Risk-averse investors: size, diversification and issuer spread first.",
            "size_score": 0.25, "diversification_score": 0.20, "issuer_diversification_score": 0.20,
            "credit_risk_score": 0.15, "governance_risk_score": 0.10, "concentration_risk_score": 0.10,
        },
        "balanced": {
            "description": "A middle ground between safety and return.",
            "size_score": 0.20, "diversification_score": 0.15, "issuer_diversification_score": 0.15,
            "credit_risk_score": 0.20, "governance_risk_score": 0.15, "concentration_risk_score": 0.15,
        },
        "institutional": {
            "description": "Large allocators: scale and diversification, more tolerance for concentration.",
            "size_score": 0.30, "diversification_score": 0.20, "issuer_diversification_score": 0.20,
            "credit_risk_score": 0.10, "governance_risk_score": 0.10, "concentration_risk_score": 0.10,
        },
    },
}

SCORE_COLUMNS: tuple[str, ...] = tuple(SHIPPED_MANIFEST["score"])
PROFILE_NAMES: tuple[str, ...] = tuple(SHIPPED_MANIFEST["profile"])


def shipped_features(dataset: str = "cda") -> tuple[FeatureSpec, ...]:
    return parse_features(SHIPPED_MANIFEST["feature"]["feature_registry"][dataset])


def shipped_scores() -> tuple[ScoreSpec, ...]:
    return parse_scores(SHIPPED_MANIFEST["score"])


def shipped_profiles() -> tuple[ProfileSpec, ...]:
    return parse_profiles(SHIPPED_MANIFEST["profile"])


def with_group_keys(cfg: Mapping[str, Any], keys: Sequence[str]) -> dict:
    """A copy of a manifest with other feature group keys."""
    import copy

    out = copy.deepcopy(dict(cfg))
    out["feature"]["group_keys"] = list(keys)
    return out
