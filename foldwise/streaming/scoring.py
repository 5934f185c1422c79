"""Streaming jobs that score incoming rows against static models and vectors.

Each job processes the files that have arrived since its last run on the same output directory, and returns its result
table. The result does not depend on arrival order, micro-batch boundaries or restarts.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from foldwise.functions import item_id, triplet_verdict
from foldwise.models.backbone import Backbone, FrozenModel
from foldwise.models.linear import LinearModel, fit_elastic_nets
from foldwise.operators import triplets
from foldwise.operators.columns import non_finite_to_null
from foldwise.operators.images import PHOTOS_PER_CALL
from foldwise.operators.scaling import Chain
from foldwise.plans.class_vectors import FIRST_NETWORK, sound_vectors
from foldwise.plans.cohort import labelled_patients
from foldwise.plans.job import Job, Source, resolve_table_paths
from foldwise.plans.outcomes import VITALS_ALPHA, VITALS_RATIO
from foldwise.plans.patient_features import summarize_patients, summary_scaling
from foldwise.plans.photos import classify
from foldwise.plans.readings import TIME_ORDER_COLUMNS, TREND_SIGNALS, readings
from foldwise.runtime import materialize, ensure_min_partitions
from foldwise.sources import files
from foldwise.sources.file_lists import FileManifest
from foldwise.sources.model_store import IncompleteModel, load_model
from foldwise.sources.photos import Decoder, decode_photos
from foldwise.sources.schemas import (
    BACKBONE_UNITS,
    N_CLASSES,
    PATIENT_HOURS,
    PHOTO_FILES,
    SIGNALS,
    TRIPLET_LINES,
    VITAL_TARGETS,
)
from foldwise.sources.tables import is_photo_folder
from foldwise.streaming.series import SERIAL_SPAN, process_available_summaries
from foldwise.streaming.tables import BatchTable, arrivals, process_available_batches

PHOTO_CLASS_SCHEMA = "photo_id string, decoded boolean, probs array<float>, class_no int, class_name string"


def _load_or_fit_vitals_models(job: Job) -> tuple[Chain, dict[str, LinearModel]]:
    """Return the feature scaler and one elastic net per vital target. They are fitted once and never retrained."""
    try:
        return load_model(job.spark, job.path("models", "vitals"))
    except IncompleteModel:
        summary_df = materialize(
            summarize_patients(readings(job).filter("split = 'train'"))
        )
    scaler = summary_scaling(summary_df)
    labelled_df = labelled_patients(job, scaler.transform(summary_df))
    fits = fit_elastic_nets(
        labelled_df,
        scaler.stages[-1].columns,
        VITAL_TARGETS,
        VITALS_ALPHA,
        VITALS_RATIO,
    )
    return load_model(
        job.spark,
        job.save_model(
            "vitals", (scaler, {name: fit[0] for name, fit in fits.items()})
        ),
    )


def stream_vitals_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    line_span: int = SERIAL_SPAN,
) -> DataFrame:
    """Incrementally update the vital-sign forecasts of test patients as their readings arrive.

    Returns (pid, n_rows, the four vital targets). The state store keys readings by patient, hour and bucket of
    `line_span` line numbers, so the cost of a batch is proportional to the patients it affects; see `streaming.series`.
    """
    with Job(spark, source, output) as job:
        scaler, models = _load_or_fit_vitals_models(job)
        stream_df = non_finite_to_null(
            arrivals(job, PATIENT_HOURS, files_per_batch).filter("split = 'test'"),
            SIGNALS,
        )
        schema = ", ".join(
            [
                "pid bigint",
                "n_rows bigint",
                *[f"{target} double" for target in VITAL_TARGETS],
            ]
        )
        forecast_table = BatchTable(
            spark, job.path("forecasts"), StructType.fromDDL(schema), ["pid"]
        )
        predictions = {
            t: models[t].prediction() if t in models else lit(None).cast("double")
            for t in VITAL_TARGETS
        }

        def upsert_forecasts(patients_df: DataFrame, batch_id: int) -> None:
            forecast_table.write(
                scaler.transform(patients_df).withColumns(predictions), batch_id
            )

        process_available_summaries(
            job,
            stream_df,
            ["pid"],
            TIME_ORDER_COLUMNS,
            SIGNALS,
            TREND_SIGNALS,
            upsert_forecasts,
            line_span,
        )
        return forecast_table.read()


def stream_triplet_verdicts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming test triplets, once per line, using the first network's L2-normalized vectors.

    Returns (line_no, status, verdict). The status is 'malformed', 'unknown_photo' or 'ok'.
    """
    with Job(spark, source, output) as job:
        vectors_df = sound_vectors(job, FIRST_NETWORK)
        get_vector_lookup = cache(
            lambda: triplets.item_lookup(
                vectors_df, "photo_id", triplets.pack_sparse("probs", True)
            )
        )
        schema = StructType.fromDDL("line_no bigint, status string, verdict int")
        verdict_table = BatchTable(spark, job.path("verdicts"), schema)

        def score_batch(lines_df: DataFrame, batch_id: int) -> None:
            parsed_df = triplets.parse_triplets(ensure_min_partitions(lines_df))
            distances_df = triplets.measure_triplets(
                parsed_df, get_vector_lookup(), "line_no", N_CLASSES
            )
            verdict = triplet_verdict(
                col("dist_ab"), col("dist_ac"), triplets.DISTANCE_DECIMALS
            )
            verdict_table.write(distances_df.withColumn("verdict", verdict), batch_id)

        process_available_batches(
            job,
            arrivals(job, TRIPLET_LINES, files_per_batch).filter("split = 'test'"),
            "append",
            score_batch,
        )
        return verdict_table.read()


def stream_photo_classes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    decoder: Decoder | None = None,
    model: FrozenModel | None = None,
    side: int = 224,
    photos_per_call: int = PHOTOS_PER_CALL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode and classify each incoming '.jpg' file once, and append its class probabilities to a table.

    Returns (photo_id, decoded, probs, class_no, class_name); files that fail to decode get nulls and are also
    quarantined. The input is either an append-only table of files or a directory of raw files. Spark's file source
    skips empty files and names such as _DSC0001.jpg, so new files in a directory are recorded in a manifest and
    streamed from there.
    """
    with Job(spark, source, output) as job:
        backbone = Backbone.of(job.read(BACKBONE_UNITS))
        class_table = BatchTable(
            spark, job.path("classes"), StructType.fromDDL(PHOTO_CLASS_SCHEMA)
        )

        def classify_batch(photo_files_df: DataFrame, batch_id: int) -> None:
            photos_df = materialize(decode_photos(photo_files_df, decoder))
            classified_df = classify(
                ensure_min_partitions(photos_df.filter("decoded")),
                backbone,
                model,
                side,
                photos_per_call,
            )
            undecoded_df = photos_df.filter("NOT decoded").select("photo_id", "decoded")
            class_table.write(
                classified_df.withColumn("decoded", lit(True)).unionByName(
                    undecoded_df, True
                ),
                batch_id,
            )

        paths = resolve_table_paths(spark, source, PHOTO_FILES)
        if is_photo_folder(spark, PHOTO_FILES, paths[0]):
            manifest = FileManifest(spark, job.path("arrivals"))
            manifest.enter(
                files.build_file_listing(spark, *paths).filter(
                    item_id(col("file_name")).isNotNull()
                )
            )
            while (n_committed := class_table.n_batches()) < manifest.n_arrivals():
                process_available_batches(
                    job, manifest.stream(n_committed + 1), "append", classify_batch
                )
        else:
            process_available_batches(
                job,
                arrivals(job, PHOTO_FILES, files_per_batch),
                "append",
                classify_batch,
            )
        result_df = class_table.read()
        job.set_aside(
            "photo_files",
            result_df.filter("NOT decoded").selectExpr(
                "photo_id", "'no JPEG picture' AS reason"
            ),
        )
        return result_df
