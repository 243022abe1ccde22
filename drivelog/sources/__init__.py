"""Sources and sinks: table readers, landing files, the frame store and exports."""
