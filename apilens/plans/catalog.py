"""Named jobs for the command line: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from . import access, bus, exports, landing, platform, store, streams, usage

JOBS = {
    # platform logs
    "daily_calls": platform.daily_calls,
    "daily_use_time": platform.daily_use_time,
    "daily_peak_per_minute": platform.daily_peak_per_minute,
    "daily_endpoint_report": platform.daily_endpoint_report,
    "daily_template_report": platform.daily_template_report,
    "daily_module_hits": platform.daily_module_hits,
    "module_hits_arrival_day": platform.module_hits_arrival_day,
    "arrival_clock_daily_peak": platform.arrival_clock_daily_peak,
    "late_arrival_matrix": platform.late_arrival_matrix,
    "approx_use_time_quantiles": platform.approx_use_time_quantiles,
    "approx_top_endpoints_per_day": platform.approx_top_endpoints_per_day,
    "parse_platform_logs": platform.parse_platform_logs,
    "split_malformed": platform.split_malformed,
    "template_endpoints": platform.template_endpoints,
    # access logs
    "extract_requests": access.extract_requests,
    "parse_access_logs": access.parse_access_logs,
    "hourly_endpoint_counts": access.hourly_endpoint_counts,
    "hourly_ip_counts": access.hourly_ip_counts,
    "minute_endpoint_counts": access.minute_endpoint_counts,
    "window_max_count": access.window_max_count,
    "busiest_endpoint_per_hour": access.busiest_endpoint_per_hour,
    "busiest_endpoint_per_minute": access.busiest_endpoint_per_minute,
    "offline_log_reports": access.offline_log_reports_job,
    "order_reports": access.order_reports,
    "preview_reports": access.preview_reports,
    "approx_hourly_distinct_ips": access.approx_hourly_distinct_ips,
    "access_daily_report": access.access_daily_report,
    # metric store and report
    "to_metric_rows": store.to_metric_rows,
    "from_metric_rows": store.from_metric_rows,
    "daily_report_pivot": store.daily_report_pivot,
    "add_counter_deltas": store.add_counter_deltas,
    "keep_max_counters": store.keep_max_counters,
    "backfill_daily_metrics": store.backfill_daily_metrics_job,
    "merge_report": exports.merge_report_job,
    "export_metrics_to_report": exports.export_metrics_job,
    "publish_metric_hashes": exports.publish_metric_hashes_job,
    "sync_metric_store": exports.sync_metric_store_job,
    "upsert_report_jdbc": exports.upsert_report_jdbc_job,
    # use of the API
    "daily_failure_report": usage.daily_failure_report,
    "tenant_daily_usage": usage.tenant_daily_usage,
    "hourly_traffic_shift": usage.hourly_traffic_shift,
    "producer_retry_impact": usage.producer_retry_impact,
    "endpoint_recovery_times": usage.endpoint_recovery_times,
    "audit_metric_store": usage.audit_metric_store,
    # landing and bus positions
    "land_platform_messages": landing.land_platform_messages_job,
    "land_access_lines": landing.land_access_lines_job,
    "landed_daily_endpoint_report": landing.landed_daily_endpoint_report_job,
    "reject_counts": bus.reject_counts,
    "consumer_lag": bus.consumer_lag,
    "resume_start_offsets": bus.resume_start_offsets,
    "resume_platform_stream": bus.resume_platform_stream_job,
    # streams run until the folder's data is processed
    "stream_platform_metrics": streams.stream_platform_metrics,
    "stream_access_metrics": streams.stream_access_metrics,
    "socket_line_metrics": streams.socket_line_metrics,
    "stream_daily_totals": streams.stream_daily_totals,
    "stream_module_hits": streams.stream_module_hits,
    "stream_minute_counts": streams.stream_minute_counts,
    "stream_daily_peak": streams.stream_daily_peak,
    "stream_final_minute_counts": streams.stream_final_minute_counts,
    "stream_closed_day_peaks": streams.stream_closed_day_peaks,
    "publish_bus_access_lines": streams.publish_bus_access_lines,
}
