"""University records pipelines: loading, standard reports, student progress, timetables and hierarchies."""
