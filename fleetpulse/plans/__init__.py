"""Jobs over a fleet store: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (``readings``,
``log_files``, ``serial_lines``, ``adapter_replies``, ``can_frames``,
``condition_tests``, ``detectors``, ``detector_nodes``).
"""
