WITH epochs AS (
    SELECT DISTINCT run_id, epoch, if(isfinite(val_loss), val_loss, NULL) AS val_loss, if(patience >= 1, patience, 5) AS patience
    FROM epoch_losses LEFT JOIN model_runs USING (run_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS place FROM epochs
), tracked AS (
    SELECT *,
        min({val_loss: val_loss, place: place, epoch: epoch}) FILTER (val_loss IS NOT NULL)
            OVER (PARTITION BY run_id ORDER BY epoch) AS best
    FROM numbered
)
SELECT run_id, patience, epoch AS stop_epoch, place - coalesce(best.place, 0) >= patience AS stopped,
    best.epoch AS best_epoch, best.val_loss AS best_val_loss
FROM tracked
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY stopped DESC, if(stopped, epoch, -epoch)) = 1
