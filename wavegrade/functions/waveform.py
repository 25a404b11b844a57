"""The nominal test waveform of each signal mode."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavegrade.functions.numeric import as_column


class Waveform(NamedTuple):
    """A sine wave centered on ``OFFSET_VOLTS`` with additive Gaussian noise."""

    amplitude: float
    frequency_hz: float
    noise_sigma: float


# The standard test signal: DC offset, sample rate, and the waveform and sampling weight of each mode.
OFFSET_VOLTS = 1.65
SAMPLE_RATE_HZ = 1000
SAMPLES_PER_BATCH = 1000
WAVEFORMS = {
    "normal": Waveform(amplitude=1.0, frequency_hz=50.0, noise_sigma=0.03),
    "noisy": Waveform(amplitude=1.0, frequency_hz=50.0, noise_sigma=0.25),
    "clipping": Waveform(amplitude=2.0, frequency_hz=50.0, noise_sigma=0.03),
    "signal_loss": Waveform(amplitude=0.0, frequency_hz=50.0, noise_sigma=0.01),
    "frequency_change": Waveform(amplitude=1.0, frequency_hz=120.0, noise_sigma=0.03),
}
MODE_WEIGHTS = {
    "normal": 3,
    "noisy": 1,
    "clipping": 1,
    "signal_loss": 1,
    "frequency_change": 1,
}

MODES = tuple(WAVEFORMS)
NORMAL_WAVEFORM = WAVEFORMS["normal"]
TONES_HZ = tuple(
    sorted({int(waveform.frequency_hz) for waveform in WAVEFORMS.values()})
)


def mode_parameter(mode: Column | str, field_name: str) -> Column:
    """Look up a field of the mode's waveform. Unknown modes fall back to ``normal``."""
    default = getattr(NORMAL_WAVEFORM, field_name)
    overrides = [
        F.when(as_column(mode) == mode_name, getattr(waveform, field_name))
        for mode_name, waveform in WAVEFORMS.items()
        if getattr(waveform, field_name) != default
    ]
    return F.coalesce(*overrides, F.lit(default))


def nominal_voltage(mode: Column | str, seconds: Column | str) -> Column:
    """Return the noiseless voltage of ``mode`` at ``seconds`` into a batch."""
    angle = 2 * math.pi * mode_parameter(mode, "frequency_hz") * as_column(seconds)
    return OFFSET_VOLTS + mode_parameter(mode, "amplitude") * F.sin(angle)
