"""The analysis jobs by name, each a function of (spark, folder of tables)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from diffract.plans import analysis, bookkeeping, calibration, conditions, cut_studies, distributions, elastic, monitoring, rates
from diffract.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "rate_comparison": rates.rate_comparison,
    "rate_comparison_all_cuts": rates.rate_comparison_all_cuts,
    "diagonal_rate_comparison": rates.diagonal_rate_comparison,
    "rate_ratio": rates.rate_ratio,
    "top_rate_seconds": rates.top_rate_seconds,
    "scan_events": analysis.scan_events,
    "select_diagonal": analysis.select_diagonal,
    "require_arm_hits": analysis.require_arm_hits,
    "require_coincidence": analysis.require_coincidence,
    "rebase_time": analysis.rebase_time,
    "distill_events": analysis.distill_events,
    "reconstruct_kinematics": analysis.reconstruct_kinematics,
    "flag_standard_cuts": analysis.flag_standard_cuts,
    "select_elastic_events": analysis.select_elastic_events,
    "single_arm_reconstruction": analysis.single_arm_reconstruction,
    "preview_distilled": analysis.preview_distilled,
    "count_events": analysis.count_events,
    "validity_pattern_counts": analysis.validity_pattern_counts,
    "t_distribution": distributions.t_distribution,
    "t_distribution_per_run": distributions.t_distribution_per_run,
    "phi_distribution": distributions.phi_distribution,
    "vertex_distribution": distributions.vertex_distribution,
    "angle_correlation_map": distributions.angle_correlation_map,
    "hit_maps": distributions.hit_maps,
    "cut_residual_histograms": distributions.cut_residual_histograms,
    "histogram_fixed": distributions.histogram_fixed,
    "histogram_shifted": distributions.histogram_shifted,
    "histogram_auto": distributions.histogram_auto,
    "overlay_shifted_rates": distributions.overlay_shifted_rates,
    "cut_residual_stats": cut_studies.cut_residual_stats,
    "cut_overlap_matrix": cut_studies.cut_overlap_matrix,
    "cut_sigma_scan": cut_studies.cut_sigma_scan,
    "cut_flow_per_run": cut_studies.cut_flow_per_run,
    "diagonal_yields": cut_studies.diagonal_yields,
    "t_quantiles_approx": cut_studies.t_quantiles_approx,
    "cut_line_fit": cut_studies.cut_line_fit,
    "arm_correlation": cut_studies.arm_correlation,
    "flag_cuts_with_dataset_params": cut_studies.flag_cuts_with_dataset_params,
    "cut_parameter_fit": cut_studies.cut_parameter_fit,
    "signal_background_fit": cut_studies.signal_background_fit,
    "pot_validity_rates": monitoring.pot_validity_rates,
    "pot_alignment_stats": monitoring.pot_alignment_stats,
    "event_defect_counts": monitoring.event_defect_counts,
    "duplicate_event_report": monitoring.duplicate_event_report,
    "late_file_report": monitoring.late_file_report,
    "file_event_reconciliation": monitoring.file_event_reconciliation,
    "distinct_events_approx": monitoring.distinct_events_approx,
    "run_time_coverage": monitoring.run_time_coverage,
    "run_summary": monitoring.run_summary,
    "bunch_rates": monitoring.bunch_rates,
    "reconstruct_with_dataset_optics": calibration.reconstruct_with_dataset_optics,
    "rate_comparison_per_dataset": calibration.rate_comparison_per_dataset,
    "optics_check": calibration.optics_check,
    "far_pot_residuals": calibration.far_pot_residuals,
    "t_distribution_per_dataset": calibration.t_distribution_per_dataset,
    "vertex_drift": calibration.vertex_drift,
    "event_rate_per_run": calibration.event_rate_per_run,
    "attach_cuts": analysis.cut_records,
    "publish_histogram": distributions.published_time_histogram,
    "luminosity_normalised_rate": calibration.luminosity_normalised_rate,
    "t_acceptance_correction": elastic.t_acceptance_correction,
    "differential_cross_section": elastic.differential_cross_section,
    "elastic_slope_fit": elastic.elastic_slope_fit,
    "elastic_slope_errors": elastic.elastic_slope_errors,
    "mixed_event_background": elastic.mixed_event_background,
    "pot_efficiency_per_run": elastic.pot_efficiency_per_run,
    "t_distribution_unfolded": elastic.t_distribution_unfolded,
    "optics_fit": elastic.optics_fit,
    "align_events": elastic.align_events,
    "cut_efficiency_per_run": cut_studies.cut_efficiency_per_run,
    "stable_rate_ranges": conditions.stable_rate_ranges,
    "events_with_conditions": conditions.events_with_conditions,
    "ingest_events": bookkeeping.ingest_events,
    "rate_comparison_unique_events": bookkeeping.rate_comparison_unique_events,
    "rate_comparison_incremental": bookkeeping.rate_comparison_incremental,
    "rate_histogram_upsert": bookkeeping.rate_histogram_upsert,
    "merge_run_histograms": bookkeeping.merge_run_histograms,
    "rate_comparison_stream": streaming.rate_comparison_stream,
    "pot_validity_stream": streaming.pot_validity_stream,
    "cut_flow_stream": streaming.cut_flow_stream,
    "windowed_rate_stream": streaming.windowed_rate_stream,
}
