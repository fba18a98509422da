"""Prepare, test and forecast many time series at once with Spark."""

from panelcast.functions.calendar import HOURLY, MONTHLY
from panelcast.spec import FeatureSpec, Panel

__all__ = ["HOURLY", "MONTHLY", "FeatureSpec", "Panel"]
