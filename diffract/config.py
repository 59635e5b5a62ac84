"""Analysis settings: detector layout, optics, beam, time window and cuts.

Every setting is a frozen dataclass so that it can be passed around freely and
turned into Spark literals.  The defaults describe dataset DS1 of the 2015
90 m run, diagonal 45b_56t; callers replace them for other data.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

ROLES = ("L_1_F", "L_2_N", "L_2_F", "R_1_F", "R_2_N", "R_2_F")
"""Arm roles of the six pots of a diagonal, in the order diagonals list them."""

LEFT_POTS = (4, 5, 20, 21, 24, 25)
RIGHT_POTS = (104, 105, 120, 121, 124, 125)
ALL_POTS = LEFT_POTS + RIGHT_POTS


def pot_column(pot_id: int) -> str:
    """Name of the event column holding the track of one pot."""
    return f"track_rp_{pot_id}_"


# Pot ids for roles L_1_F, L_2_N, L_2_F, R_1_F, R_2_N, R_2_F of the four
# declared diagonals (b = bottom, t = top; 45 is the left arm, 56 the right).
DIAGONALS: dict[str, tuple[int, int, int, int, int, int]] = {
    "d45b_56t": (5, 21, 25, 104, 120, 124),
    "ad45b_56b": (5, 21, 25, 105, 121, 125),
    "d45t_56b": (4, 20, 24, 105, 121, 125),
    "ad45t_56t": (4, 20, 24, 104, 120, 124),
}
DEFAULT_DIAGONAL = "d45b_56t"


def diagonal_pots(diagonal: str) -> dict[str, int]:
    """Map role -> pot id for a named diagonal; unknown names are an error."""
    if diagonal not in DIAGONALS:
        raise ValueError(
            f"unknown diagonal {diagonal!r}; known: {', '.join(DIAGONALS)}"
        )
    return dict(zip(ROLES, DIAGONALS[diagonal]))


@dataclass(frozen=True)
class UnitOptics:
    """Linear transport of one pot: x = v_x*vtx_x + s*L_x*th_x (L in mm)."""

    v_x: float
    L_x: float
    v_y: float
    L_y: float


@dataclass(frozen=True)
class Optics:
    """Optics of the six roles.  Only the 2_N and 2_F roles enter formulas."""

    L_2_F: UnitOptics
    L_2_N: UnitOptics
    L_1_F: UnitOptics
    R_1_F: UnitOptics
    R_2_N: UnitOptics
    R_2_F: UnitOptics

    def role(self, role: str) -> UnitOptics:
        return getattr(self, role)


# Default optics per role: v_x, L_x (mm), v_y, L_y (mm).
DEFAULT_OPTICS = Optics(
    L_2_F=UnitOptics(-1.8975238180785, 106.24114216534, -3.186328e-9, 261861.07319594),
    L_2_N=UnitOptics(-2.1876926248587, 2953.54551535812, 0.020514691932280, 236739.17844622),
    L_1_F=UnitOptics(-2.2756291135852, 3816.42926806849, 0.026731729097787, 229125.91622497),
    R_1_F=UnitOptics(-2.2582096378676, 3761.73451557219, 0.026620752547344, 229831.72867404),
    R_2_N=UnitOptics(-2.1682134167719, 2890.89335973313, 0.020429520698897, 237534.68452721),
    R_2_F=UnitOptics(-1.8712479992497, 17.33151135160, -2.3213780e-8, 262952.54622452),
)


@dataclass(frozen=True)
class Momentum:
    """Beam momentum in GeV; p enters the formulas, p_L and p_R are kept only."""

    p: float = 6500.0
    p_L: float = 6500.0
    p_R: float = 6500.0


@dataclass(frozen=True)
class Environment:
    momentum: Momentum = field(default_factory=Momentum)
    optics: Optics = DEFAULT_OPTICS


DEFAULT_ENVIRONMENT = Environment()

# Epoch second event times are rebased to: 2015-10-14 22:00:00 UTC.
TIME_ORIGIN = 1444860000
# Rebased time window of the rate histograms, both ends included.
TIMESTAMP_MIN = 20900
TIMESTAMP_MAX = 31500


@dataclass(frozen=True)
class Cut:
    """Linear cut |a*qa + b*qb + c| <= n_sigma*si on two reconstructed quantities.

    Quantities are names of flat kinematics columns (``right_th_x``) or
    ``"<col> - <col>"`` differences of two of them.
    """

    cut_id: int
    qa: str
    qb: str
    a: float
    b: float
    c: float
    si: float

    def with_params(self, **kwargs) -> "Cut":
        return replace(self, **kwargs)


# The three standard cuts with their effective coefficients.  Cut 2 reads th_x
# like cut 1, and cut 7 subtracts left vtx_y from right vtx_x: both are kept
# exactly as the analysis defines them, although th_y and vtx_x were probably
# meant.  Passing cut 2 therefore implies passing cut 1.
STANDARD_CUTS: tuple[Cut, ...] = (
    Cut(1, "right_th_x", "left_th_x", -1.0, 1.0, 5e-7, 9.5e-6),
    Cut(2, "right_th_x", "left_th_x", -1.0, 1.0, -2.1e-7, 2.8e-6),
    Cut(7, "double_th_x", "right_vtx_x - left_vtx_y", -181.0, 1.0, 0.0, 0.012),
)
N_SIGMA = 4.0


def standard_cut(cut_id: int) -> Cut:
    for cut in STANDARD_CUTS:
        if cut.cut_id == cut_id:
            return cut
    raise ValueError(f"no standard cut {cut_id}")


# Quantity names the cut table may use, mapped to flat kinematics columns.
CUT_QUANTITIES: dict[str, str] = {
    "right.th_x": "right_th_x",
    "left.th_x": "left_th_x",
    "right.th_y": "right_th_y",
    "left.th_y": "left_th_y",
    "double.th_x": "double_th_x",
    "right.vtx_x - left.vtx_x": "right_vtx_x - left_vtx_x",
}
